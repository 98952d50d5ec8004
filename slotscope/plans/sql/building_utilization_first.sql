SELECT semester, split_part(location, ' ', 1) AS building,
       arg_min(CAST(CAST(enrolled AS BIGINT) // CAST(capacity AS BIGINT) AS DOUBLE), row_id) AS utilization
FROM typed_scheduled
WHERE enrolled >= 0 AND capacity <> 0
GROUP BY semester, building
