SELECT arg_max_null(semester, concat_ws('_', semester, dept)) AS semester,
       arg_max_null(dept, concat_ws('_', semester, dept)) AS dept,
       enrollment
FROM (SELECT semester, dept, CAST(sum(enrolled) AS BIGINT) AS enrollment
      FROM scheduled_rows WHERE enrolled >= 0 GROUP BY semester, dept)
GROUP BY enrollment
ORDER BY enrollment DESC
LIMIT 10
