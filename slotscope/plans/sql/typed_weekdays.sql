-- One row per weekly meeting of every typed section (shared by the room and weekday queries).
WITH coded AS (
  SELECT row_id, semester, regexp_replace(days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
  FROM class_sections WHERE days IS NOT NULL),
letters AS (
  SELECT row_id, semester,
         CASE WHEN instr(d, '-') = 0 THEN d
              WHEN length(d) >= 3
               AND instr('MTWRFSU', substring(d, 1, 1)) >= 1
               AND instr('MTWRFSU', substring(d, 3, 1)) >= instr('MTWRFSU', substring(d, 1, 1))
              THEN substring('MTWRFSU', instr('MTWRFSU', substring(d, 1, 1)),
                             instr('MTWRFSU', substring(d, 3, 1)) - instr('MTWRFSU', substring(d, 1, 1)) + 1)
              ELSE '' END AS s
  FROM coded),
meetings AS (
  SELECT row_id, semester, codes FROM (
    SELECT row_id, semester, regexp_extract_all(s, '[MTWRFSU]') AS codes FROM letters)),
numbered AS (
  SELECT row_id, semester, CAST(generate_subscripts(codes, 1) AS INTEGER) AS meeting_no, codes FROM meetings)
SELECT row_id, semester, meeting_no,
       CASE codes[meeting_no] WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
            WHEN 'R' THEN 'Thursday' WHEN 'F' THEN 'Friday' WHEN 'S' THEN 'Saturday'
            ELSE 'Sunday' END AS weekday
FROM numbered
