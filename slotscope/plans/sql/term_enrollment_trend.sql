WITH terms AS (
  SELECT regexp_replace(semester, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, enrolled
  FROM typed_scheduled WHERE enrolled >= 0),
parsed AS (
  SELECT CAST(substring(t, length(t) - 3, 4) AS INTEGER) AS year,
         substring(t, 1, length(t) - 5) AS season, enrolled
  FROM terms
  WHERE regexp_full_match(t, '(Winter|Spring|Summer|Fall) [0-9]{4}')),
totals AS (
  SELECT year, season, count(*) AS n_sections, CAST(sum(enrolled) AS BIGINT) AS enrollment
  FROM parsed GROUP BY year, season)
SELECT year, season, n_sections, enrollment,
       enrollment - lag(enrollment) OVER (ORDER BY year,
         CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 ELSE 4 END) AS change
FROM totals
