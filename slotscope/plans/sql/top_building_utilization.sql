SELECT arg_max_null(semester, concat_ws('_', semester, building)) AS semester,
       arg_max_null(building, concat_ws('_', semester, building)) AS building,
       utilization
FROM (
  SELECT semester, split_part(location, ' ', 1) AS building,
         sum(CAST(CAST(enrolled AS BIGINT) // CAST(capacity AS BIGINT) AS DOUBLE)) AS utilization
  FROM scheduled_rows
  WHERE enrolled >= 0 AND capacity <> 0
  GROUP BY semester, building)
GROUP BY utilization
ORDER BY utilization DESC
LIMIT 10
