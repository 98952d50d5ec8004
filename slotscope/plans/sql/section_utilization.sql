SELECT row_id, semester, dept, split_part(location, ' ', 1) AS building,
       CASE WHEN capacity <> 0 THEN CAST(CAST(enrolled AS BIGINT) // CAST(capacity AS BIGINT) AS DOUBLE) END AS utilization
FROM class_sections
