SELECT CASE grouping(semester, dept) WHEN 0 THEN 'department' WHEN 1 THEN 'semester' ELSE 'total' END AS level,
       semester, dept, count(*) AS n_sections, CAST(sum(enrolled) AS BIGINT) AS enrollment
FROM typed_scheduled
WHERE enrolled >= 0
GROUP BY ROLLUP (semester, dept)
