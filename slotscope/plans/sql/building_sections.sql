SELECT semester, split_part(location, ' ', 1) AS building, count(*) AS n_sections
FROM scheduled_rows
GROUP BY semester, building
