WITH deliveries AS (
  SELECT source_file, received_at, lower(string_split(source_file, '/')[3]) AS term,
         lead(received_at) OVER (PARTITION BY source_file ORDER BY received_at) AS replaced_at
  FROM (SELECT DISTINCT source_file, received_at FROM section_lines)),
counted AS (
  SELECT source_file, received_at, count(*) AS n, coalesce(sum(enrolled) FILTER (enrolled >= 0), 0) AS students
  FROM scheduled_rows GROUP BY ALL),
valid AS (SELECT d.*, coalesce(n, 0) AS n, coalesce(students, 0) AS students FROM deliveries d LEFT JOIN counted USING (source_file, received_at)),
moments AS (SELECT DISTINCT source_file, received_at, lower(string_split(source_file, '/')[3]) AS term FROM exam_lines)
SELECT source_file, received_at AT TIME ZONE 'UTC' AS received_at, term,
       count(*) FILTER (in_force) AS n_files,
       CAST(coalesce(sum(n) FILTER (in_force), 0) AS BIGINT) AS n_sections,
       CAST(coalesce(sum(students) FILTER (in_force), 0) AS BIGINT) AS enrollment,
       CAST(coalesce(sum(n) FILTER (replaced_at IS NULL), 0) AS BIGINT) AS final_sections
FROM (SELECT m.*, v.n, v.students, v.replaced_at,
             v.received_at <= m.received_at AND coalesce(v.replaced_at > m.received_at, true) AS in_force
      FROM moments m LEFT JOIN valid v ON v.term = m.term)
GROUP BY ALL
