WITH c AS (
  SELECT semester, split_part(location, ' ', 1) AS building, count(*) AS n_sections,
         CAST(sum(enrolled) AS BIGINT) AS enrollment
  FROM scheduled_rows GROUP BY semester, building),
e AS (
  SELECT semester, split_part(location, ' ', 1) AS building, count(*) AS n_exams FROM exam_rows
  WHERE enrolled >= 0 AND n_fields <= 14 GROUP BY semester, building)
SELECT coalesce(c.semester, e.semester) AS semester, coalesce(c.building, e.building) AS building,
       coalesce(c.n_sections, 0) AS n_sections, c.enrollment, coalesce(e.n_exams, 0) AS n_exams
FROM c FULL OUTER JOIN e ON c.semester = e.semester AND c.building = e.building
