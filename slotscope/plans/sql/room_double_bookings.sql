WITH rooms AS (
  SELECT c.line_id, l.value, c.semester, c.location, c.time_slot,
         regexp_replace(c.days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
  FROM scheduled_rows c JOIN section_lines l ON c.line_id = l.line_id
  WHERE instr(c.location, ' ') > 1),
letters AS (
  SELECT line_id, value, semester, location, time_slot,
         CASE WHEN instr(d, '-') = 0 THEN d
              WHEN length(d) >= 3
               AND instr('MTWRFSU', substring(d, 1, 1)) >= 1
               AND instr('MTWRFSU', substring(d, 3, 1)) >= instr('MTWRFSU', substring(d, 1, 1))
              THEN substring('MTWRFSU', instr('MTWRFSU', substring(d, 1, 1)),
                             instr('MTWRFSU', substring(d, 3, 1)) - instr('MTWRFSU', substring(d, 1, 1)) + 1)
              ELSE '' END AS s
  FROM rooms),
days AS (
  SELECT DISTINCT line_id, value, semester, location, time_slot,
         unnest(regexp_extract_all(s, '[MTWRFSU]')) AS day
  FROM letters)
SELECT a.semester, a.location, a.time_slot, a.line_id AS line_id_a, b.line_id AS line_id_b,
       CAST(count(*) AS INTEGER) AS shared_days
FROM days a JOIN days b
  ON a.semester = b.semester AND a.location = b.location AND a.time_slot = b.time_slot AND a.day = b.day
WHERE a.line_id < b.line_id AND a.value <> b.value
GROUP BY a.semester, a.location, a.time_slot, a.line_id, b.line_id
