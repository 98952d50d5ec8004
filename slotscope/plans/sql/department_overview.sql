WITH c AS (
  SELECT semester, dept, count(*) AS n_sections, CAST(sum(enrolled) AS BIGINT) AS enrollment
  FROM scheduled_rows WHERE enrolled >= 0 GROUP BY semester, dept),
u AS (
  SELECT semester, dept, sum(CAST(CAST(enrolled AS BIGINT) // CAST(capacity AS BIGINT) AS DOUBLE)) AS utilization
  FROM scheduled_rows WHERE enrolled >= 0 AND capacity <> 0 GROUP BY semester, dept),
e AS (
  SELECT semester, dept, count(*) AS n_exams FROM exam_rows
  WHERE enrolled >= 0 AND n_fields <= 14 GROUP BY semester, dept)
SELECT coalesce(c.semester, e.semester) AS semester, coalesce(c.dept, e.dept) AS dept,
       coalesce(c.n_sections, 0) AS n_sections, coalesce(c.enrollment, 0) AS enrollment,
       u.utilization, coalesce(e.n_exams, 0) AS n_exams
FROM c LEFT JOIN u ON c.semester = u.semester AND c.dept = u.dept
FULL OUTER JOIN e ON c.semester = e.semester AND c.dept = e.dept
