WITH taught AS (
  SELECT regexp_replace(dept, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dept,
         regexp_extract(regexp_replace(semester, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^(Winter|Spring|Summer|Fall) [0-9]{4}$') AS term,
         string_split(regexp_replace(location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ')[1] AS building,
         regexp_replace(days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS days,
         regexp_replace(time_slot, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time_slot
  FROM typed_scheduled),
known AS (SELECT * FROM taught WHERE dept <> '' AND term <> ''),
habits AS (
  SELECT dept, building, days, time_slot, count(DISTINCT term) AS n_terms, count(*) AS n_sections
  FROM known
  GROUP BY GROUPING SETS ((dept, building, days), (dept, building, time_slot), (dept, days, time_slot), (dept, building, days, time_slot)))
SELECT dept, building, days, time_slot, n_terms, n_sections, n_terms / all_terms AS term_share
FROM habits JOIN (SELECT dept, count(DISTINCT term) AS all_terms FROM known GROUP BY dept) USING (dept)
WHERE n_terms >= 4 AND n_terms * 10 >= all_terms
