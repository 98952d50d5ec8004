SELECT semester, dept,
       sum(CAST(CAST(enrolled AS BIGINT) // CAST(capacity AS BIGINT) AS DOUBLE)) AS utilization
FROM scheduled_rows
WHERE enrolled >= 0 AND capacity <> 0
GROUP BY semester, dept
