WITH split AS (
  SELECT line_id, report, source_file,
         string_split(value, CASE WHEN report = 'section_enrollment' THEN ';' ELSE chr(9) END) AS parts
  FROM saved_reports),
keyed AS (
  SELECT line_id, report, source_file, parts[1] AS key, parts[2] AS score_text FROM split)
SELECT line_id, report, source_file,
       CASE WHEN instr(key, '_') > 0 THEN substring(key, 1, instr(key, '_') - 1) ELSE key END AS semester,
       CASE WHEN instr(key, '_') > 0 THEN substring(key, instr(key, '_') + 1) END AS dimension,
       CASE WHEN regexp_full_match(score_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(score_text AS DOUBLE) END AS score
FROM keyed
