SELECT 'building_exams' AS report, semester, split_part(location, ' ', 1) AS dimension, CAST(count(*) AS DOUBLE) AS value
FROM exam_sittings WHERE enrolled >= 0 AND n_fields <= 14 GROUP BY semester, dimension
UNION ALL
SELECT 'semester_exams', semester, NULL, CAST(count(*) AS DOUBLE)
FROM exam_sittings WHERE enrolled >= 0 AND n_fields <= 14 GROUP BY semester
UNION ALL
SELECT 'department_exams', semester, dept, CAST(count(*) AS DOUBLE)
FROM exam_sittings WHERE enrolled >= 0 AND n_fields <= 14 GROUP BY semester, dept
