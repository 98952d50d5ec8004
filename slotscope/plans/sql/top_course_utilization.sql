SELECT arg_max_null(semester, concat_ws('_', semester, course)) AS semester,
       arg_max_null(course, concat_ws('_', semester, course)) AS course,
       utilization
FROM (SELECT semester, course,
             sum(CAST(CAST(enrolled AS BIGINT) // CAST(capacity AS BIGINT) AS DOUBLE)) AS utilization
      FROM typed_scheduled WHERE enrolled >= 0 AND capacity <> 0
      GROUP BY semester, course)
GROUP BY utilization
ORDER BY utilization DESC
LIMIT 10
