WITH split AS (
  SELECT *, string_split(value, CASE WHEN report = 'section_enrollment' THEN ';' ELSE chr(9) END) AS parts
  FROM saved_reports),
scored AS (
  SELECT report, source_file, parts[1] AS key, line_no, line_id,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(parts[2] AS DOUBLE) END AS score
  FROM split),
last_lines AS (
  SELECT * FROM scored WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report, source_file, key ORDER BY line_no DESC, line_id DESC) = 1),
runs AS (
  SELECT report, source_file, lag(source_file) OVER (PARTITION BY report ORDER BY source_file) AS before
  FROM (SELECT DISTINCT report, source_file FROM saved_reports)),
newer AS (SELECT r.report, r.source_file, l.key, l.score FROM runs r JOIN last_lines l USING (report, source_file)
          WHERE r.before IS NOT NULL),
older AS (SELECT r.report, r.source_file, l.key, l.score
          FROM runs r JOIN last_lines l ON r.report = l.report AND r.before = l.source_file),
compared AS (
  SELECT report, source_file, key, o.score AS old_score, n.score AS new_score
  FROM newer n FULL JOIN older o USING (report, source_file, key))
SELECT report, source_file,
       CASE WHEN instr(key, '_') > 0 THEN substring(key, 1, instr(key, '_') - 1) ELSE key END AS semester,
       CASE WHEN instr(key, '_') > 0 THEN substring(key, instr(key, '_') + 1) END AS dimension,
       CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_score, new_score
FROM compared WHERE old_score IS DISTINCT FROM new_score
