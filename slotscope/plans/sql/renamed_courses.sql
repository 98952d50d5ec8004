WITH titles AS (
  SELECT regexp_replace(dept, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dept,
         trim(regexp_replace(lower(course), '[^\p{L}\p{N}]+', ' ', 'g')) AS title,
         regexp_extract(regexp_replace(semester, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^(Winter|Spring|Summer|Fall) ([0-9]{4})$', ['season', 'year']) AS label
  FROM class_sections),
spans AS (
  SELECT dept, title, min(term) AS first_term, max(term) AS last_term
  FROM (SELECT dept, title, TRY_CAST(label.year AS INTEGER) * 4 + list_position(['Winter', 'Spring', 'Summer', 'Fall'], label.season) - 1 AS term FROM titles)
  WHERE dept <> '' AND title <> '' AND term IS NOT NULL GROUP BY dept, title),
runs AS (
  SELECT *, list_distinct(list_transform(range(1, length(title) + 1), lambda i: substring(' ' || title || ' ', i, 3))) AS runs,
         list_filter(string_split(title, ' '), lambda w: regexp_matches(w, '^([ivx]+|[0-9]+)$')) AS numbers
  FROM spans),
pairs AS (
  SELECT o.dept, o.title AS old_title, n.title AS new_title, o.last_term, n.first_term,
         len(list_intersect(o.runs, n.runs)) AS common, len(o.runs) + len(n.runs) AS total
  FROM runs o JOIN runs n ON o.dept = n.dept AND o.numbers = n.numbers AND n.first_term BETWEEN o.last_term + 1 AND o.last_term + 4)
SELECT dept, old_title, new_title,
       ['Winter', 'Spring', 'Summer', 'Fall'][last_term % 4 + 1] || ' ' || last_term // 4 AS last_term,
       ['Winter', 'Spring', 'Summer', 'Fall'][first_term % 4 + 1] || ' ' || first_term // 4 AS first_term,
       common / (total - common) AS similarity
FROM pairs WHERE 100 * common >= 70 * (total - common)
