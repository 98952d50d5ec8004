SELECT semester, dept, enrollment, rank FROM (
  SELECT semester, dept, enrollment,
         CAST(rank() OVER (PARTITION BY semester ORDER BY enrollment DESC) AS INTEGER) AS rank
  FROM (SELECT semester, dept, CAST(sum(enrolled) AS BIGINT) AS enrollment
        FROM typed_scheduled WHERE enrolled >= 0 GROUP BY semester, dept))
WHERE rank <= 3
