SELECT semester, dept, count(*) AS n_sections
FROM scheduled_rows
WHERE enrolled >= 0
GROUP BY semester, dept
