WITH labelled AS (
  SELECT *, regexp_replace(semester, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM class_sections),
dated AS (
  SELECT CAST(right(t, 4) AS INTEGER) AS year, left(t, length(t) - 5) AS season,
         year * 4 + CASE season WHEN 'Winter' THEN 0 WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 ELSE 3 END AS term,
         row_id, struct_pack(a := n_fields, b := dept, c := location, d := days, e := time_slot, f := course,
                             g := enrolled, h := capacity)::VARCHAR AS content
  FROM labelled WHERE regexp_full_match(t, '(Winter|Spring|Summer|Fall) [0-9]{4}')),
totals AS (SELECT term, year, season, count(*) AS n_sections FROM dated GROUP BY ALL),
copies AS (
  SELECT a.term, b.term AS source, b.year, b.season, count(*) AS n
  FROM dated a JOIN (SELECT DISTINCT term, year, season, content FROM dated) b
    ON a.content = b.content AND b.term < a.term
  GROUP BY ALL),
best AS (SELECT * FROM copies QUALIFY row_number() OVER (PARTITION BY term ORDER BY n DESC, source DESC) = 1)
SELECT t.year, t.season, t.n_sections, b.year AS source_year, b.season AS source_season,
       coalesce(b.n, 0) AS n_copied, coalesce(b.n, 0) / t.n_sections AS copied_share
FROM totals t LEFT JOIN best b ON t.term = b.term
