WITH c AS (
  SELECT semester, count(*) AS n_sections,
         CAST(coalesce(sum(enrolled) FILTER (WHERE enrolled >= 0), 0) AS BIGINT) AS enrollment,
         count(*) FILTER (WHERE n_fields <= 11 AND enrolled >= 0
                          AND regexp_replace(location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'Online') AS n_online,
         count(*) FILTER (WHERE n_fields <= 11 AND enrolled >= 0 AND contains(course, 'Seminar')) AS n_seminar
  FROM scheduled_rows GROUP BY semester),
e AS (
  SELECT semester, count(*) AS n_exams FROM exam_rows
  WHERE enrolled >= 0 AND n_fields <= 14 GROUP BY semester)
SELECT coalesce(c.semester, e.semester) AS semester,
       coalesce(c.n_sections, 0) AS n_sections, coalesce(c.enrollment, 0) AS enrollment,
       coalesce(c.n_online, 0) AS n_online, coalesce(c.n_seminar, 0) AS n_seminar,
       coalesce(e.n_exams, 0) AS n_exams
FROM c FULL OUTER JOIN e ON c.semester = e.semester
