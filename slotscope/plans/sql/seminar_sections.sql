SELECT semester, count(*) AS n_sections
FROM scheduled_rows
WHERE n_fields <= 11 AND enrolled >= 0 AND contains(course, 'Seminar')
GROUP BY semester
