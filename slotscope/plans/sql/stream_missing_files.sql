WITH files AS (
  SELECT lower(string_split(source_file, '/')[3]) AS term, lower(string_split(source_file, '/')[4]) AS name,
         CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM section_lines),
named AS (
  SELECT term, regexp_extract(name, '^(.*)-', 1, 's') AS dept, min(day) AS first_day_seen
  FROM files WHERE instr(name, '-') > 0 GROUP BY ALL),
begins AS (
  SELECT lower(replace(term, ' ', '')) AS term, min(first_day) AS first_day FROM terms GROUP BY 1
  HAVING min(first_day) < (SELECT max(day) FROM files)),
due AS (
  SELECT term, first_day, left(term, length(term) - 4) || lpad(CAST(CAST(right(term, 4) AS INTEGER) - 1 AS VARCHAR), 4, '0') AS year_earlier
  FROM begins WHERE regexp_full_match(term, '\p{L}+[0-9]{4}'))
SELECT d.term, n.dept, d.first_day
FROM due d JOIN named n ON n.term = d.year_earlier AND n.first_day_seen <= d.first_day
WHERE NOT EXISTS (SELECT 1 FROM named o WHERE o.term = d.term AND o.dept = n.dept AND o.first_day_seen <= d.first_day)
