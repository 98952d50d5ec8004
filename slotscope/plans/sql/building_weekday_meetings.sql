WITH coded AS (
  SELECT semester, split_part(location, ' ', 1) AS building,
         regexp_replace(days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
  FROM typed_scheduled WHERE n_fields <= 11),
letters AS (
  SELECT semester, building,
         CASE WHEN instr(d, '-') = 0 THEN d
              WHEN length(d) >= 3
               AND instr('MTWRFSU', substring(d, 1, 1)) >= 1
               AND instr('MTWRFSU', substring(d, 3, 1)) >= instr('MTWRFSU', substring(d, 1, 1))
              THEN substring('MTWRFSU', instr('MTWRFSU', substring(d, 1, 1)),
                             instr('MTWRFSU', substring(d, 3, 1)) - instr('MTWRFSU', substring(d, 1, 1)) + 1)
              ELSE '' END AS s
  FROM coded),
meetings AS (
  SELECT semester, building, unnest(regexp_extract_all(s, '[MTWRFSU]')) AS code FROM letters)
SELECT semester, building,
       CASE code WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
                 WHEN 'R' THEN 'Thursday' WHEN 'F' THEN 'Friday' WHEN 'S' THEN 'Saturday'
                 ELSE 'Sunday' END AS weekday,
       count(*) AS n_meetings
FROM meetings
GROUP BY ALL
