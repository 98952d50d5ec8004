WITH split AS (
  SELECT report,
         string_split(value, CASE WHEN report = 'section_enrollment' THEN ';' ELSE chr(9) END) AS parts
  FROM saved_reports),
keyed AS (
  SELECT report, parts[1] AS key,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(parts[2] AS DOUBLE) END AS score
  FROM split),
best AS (
  SELECT report, score, max(key) AS key FROM keyed WHERE score IS NOT NULL GROUP BY report, score),
ranked AS (
  SELECT report, score, key,
         CAST(row_number() OVER (PARTITION BY report ORDER BY score DESC) AS INTEGER) AS rank
  FROM best)
SELECT report, rank,
       CASE WHEN instr(key, '_') > 0 THEN substring(key, 1, instr(key, '_') - 1) ELSE key END AS semester,
       CASE WHEN instr(key, '_') > 0 THEN substring(key, instr(key, '_') + 1) END AS dimension,
       score
FROM ranked WHERE rank <= 10
ORDER BY report, rank
