SELECT semester, dept, CAST(sum(enrolled) AS BIGINT) AS enrollment
FROM scheduled_rows
WHERE enrolled >= 0
GROUP BY semester, dept
