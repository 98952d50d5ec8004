WITH rooms AS (
  SELECT line_id, semester, location, time_slot,
         regexp_replace(days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
  FROM scheduled_rows
  WHERE instr(location, ' ') > 1),
letters AS (
  SELECT line_id, semester, location, time_slot,
         CASE WHEN instr(d, '-') = 0 THEN d
              WHEN length(d) >= 3
               AND instr('MTWRFSU', substring(d, 1, 1)) >= 1
               AND instr('MTWRFSU', substring(d, 3, 1)) >= instr('MTWRFSU', substring(d, 1, 1))
              THEN substring('MTWRFSU', instr('MTWRFSU', substring(d, 1, 1)),
                             instr('MTWRFSU', substring(d, 3, 1)) - instr('MTWRFSU', substring(d, 1, 1)) + 1)
              ELSE '' END AS s
  FROM rooms),
days AS (
  SELECT DISTINCT line_id, semester, location, time_slot,
         unnest(regexp_extract_all(s, '[MTWRFSU]')) AS day
  FROM letters)
SELECT semester, split_part(location, ' ', 1) AS building,
       CASE day WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
                WHEN 'R' THEN 'Thursday' WHEN 'F' THEN 'Friday' WHEN 'S' THEN 'Saturday'
                ELSE 'Sunday' END AS weekday,
       time_slot,
       count(DISTINCT location) AS n_rooms,
       count(*) AS n_sections
FROM days
GROUP BY ALL
