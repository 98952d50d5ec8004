WITH files AS (
  SELECT source_file, min(received_at) AT TIME ZONE 'UTC' AS first_at, string_split(source_file, '/')[3] AS term
  FROM section_lines GROUP BY source_file),
begins AS (SELECT lower(replace(term, ' ', '')) AS t, min(first_day) AS first_day FROM terms GROUP BY 1)
SELECT f.term, f.source_file, b.first_day, f.first_at,
       CAST(CAST(f.first_at AS DATE) - b.first_day AS INTEGER) AS days_late
FROM files f JOIN begins b ON lower(f.term) = b.t
WHERE CAST(f.first_at AS DATE) > b.first_day
