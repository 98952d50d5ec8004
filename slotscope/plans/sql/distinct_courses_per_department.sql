SELECT semester, dept, count(*) AS n_sections, count(DISTINCT course) AS n_courses
FROM typed_scheduled
WHERE enrolled >= 0
GROUP BY semester, dept
