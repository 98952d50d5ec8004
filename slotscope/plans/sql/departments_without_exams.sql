WITH c AS (
  SELECT semester, dept, count(*) AS n_sections
  FROM scheduled_rows WHERE enrolled >= 0 GROUP BY semester, dept),
e AS (
  SELECT semester, dept FROM exam_rows WHERE enrolled >= 0 AND n_fields <= 14)
SELECT semester, dept, n_sections FROM c
WHERE semester IN (SELECT semester FROM e)
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.semester = c.semester AND e.dept = c.dept)
