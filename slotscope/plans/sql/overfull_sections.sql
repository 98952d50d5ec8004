SELECT row_id, semester, dept, split_part(location, ' ', 1) AS building, course, enrolled, capacity,
       CAST(CAST(enrolled AS BIGINT) // CAST(capacity AS BIGINT) AS DOUBLE) AS utilization,
       CAST(enrolled - capacity AS INTEGER) AS excess
FROM typed_scheduled
WHERE capacity > 0 AND enrolled >= capacity
