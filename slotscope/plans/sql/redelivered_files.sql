WITH lines AS (
  SELECT 0 AS t, source_file, received_at, line_no, value FROM section_lines
  UNION ALL
  SELECT 1 AS t, source_file, received_at, line_no, value FROM exam_lines),
deliveries AS (
  SELECT t, source_file, received_at,
         row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, t DESC) AS recency
  FROM (SELECT DISTINCT t, source_file, received_at FROM lines)),
files AS (
  SELECT source_file, count(*) AS n_deliveries, min(received_at) AS first_at, max(received_at) AS last_at
  FROM deliveries GROUP BY source_file HAVING count(*) >= 2),
cmp AS (
  SELECT l.source_file, l.line_no, l.value,
         count(*) FILTER (WHERE d.recency = 1) AS latest,
         count(*) FILTER (WHERE d.recency = 2) AS previous
  FROM lines l JOIN deliveries d
    ON l.t = d.t AND l.source_file = d.source_file AND l.received_at = d.received_at
  WHERE d.recency <= 2
  GROUP BY l.source_file, l.line_no, l.value)
SELECT f.source_file, f.n_deliveries, f.first_at AT TIME ZONE 'UTC' AS first_at, f.last_at AT TIME ZONE 'UTC' AS last_at,
       coalesce((SELECT bool_or(latest <> previous) FROM cmp WHERE cmp.source_file = f.source_file), false) AS changed
FROM files f
