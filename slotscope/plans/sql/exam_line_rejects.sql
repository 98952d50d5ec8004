SELECT line_id, source_file, line_no, value, reason FROM (
  SELECT x.line_id, x.source_file, l.line_no, l.value,
         CASE WHEN x.n_fields < 13 THEN 'short'
              WHEN x.n_fields > 14 THEN 'wide'
              WHEN x.enrolled IS NULL THEN 'bad_enrolled'
              WHEN x.enrolled < 0 THEN 'negative_enrolled' END AS reason
  FROM exam_rows x JOIN exam_lines l ON x.line_id = l.line_id)
WHERE reason IS NOT NULL
