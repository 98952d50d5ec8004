WITH arrivals AS (
  SELECT 'class' AS schedule, source_file, received_at FROM section_lines
  UNION ALL
  SELECT 'exam' AS schedule, source_file, received_at FROM exam_lines)
SELECT schedule, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_lines,
       count(DISTINCT source_file) AS n_files,
       count(DISTINCT source_file || '|' || CAST(epoch_us(received_at) AS VARCHAR)) AS n_deliveries
FROM arrivals
GROUP BY ALL
