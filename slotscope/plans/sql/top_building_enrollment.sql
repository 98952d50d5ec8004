SELECT arg_max_null(semester, concat_ws('_', semester, building)) AS semester,
       arg_max_null(building, concat_ws('_', semester, building)) AS building,
       enrollment
FROM (SELECT semester, split_part(location, ' ', 1) AS building, CAST(sum(enrolled) AS BIGINT) AS enrollment
      FROM scheduled_rows WHERE enrolled >= 0 GROUP BY semester, building)
GROUP BY enrollment
ORDER BY enrollment DESC
LIMIT 10
