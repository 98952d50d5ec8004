SELECT * FROM (
  SELECT semester, split_part(location, ' ', 1) AS building,
         arg_min(CAST(CAST(enrolled AS BIGINT) // CAST(capacity AS BIGINT) AS DOUBLE), line_id) AS utilization
  FROM scheduled_rows
  WHERE enrolled >= 0 AND capacity <> 0
  GROUP BY semester, building)
WHERE utilization >= 1
