SELECT semester, split_part(location, ' ', 1) AS building, CAST(sum(enrolled) AS BIGINT) AS enrollment
FROM scheduled_rows
WHERE enrolled IS NOT NULL
GROUP BY semester, building
