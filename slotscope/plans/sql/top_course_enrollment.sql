SELECT arg_max_null(semester, line_id) AS semester,
       arg_max_null(course, line_id) AS course,
       CAST(enrolled AS BIGINT) AS enrollment
FROM scheduled_rows
WHERE enrolled >= 0
GROUP BY enrolled
ORDER BY enrollment DESC
LIMIT 10
