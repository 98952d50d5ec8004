SELECT semester, count(*) AS n_sections
FROM scheduled_rows
WHERE n_fields <= 11 AND enrolled >= 0
  AND regexp_replace(location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'Online'
GROUP BY semester
