SELECT semester, dept, count(*) AS n_exams
FROM exam_rows
WHERE enrolled >= 0 AND n_fields <= 14
GROUP BY semester, dept
