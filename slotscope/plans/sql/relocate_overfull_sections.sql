WITH weekdays AS (
  SELECT row_id, list(DISTINCT weekday) AS days FROM typed_weekdays GROUP BY row_id),
placed AS (
  SELECT s.row_id, s.semester, s.location, s.time_slot, s.enrolled, s.capacity,
         string_split(s.location, ' ')[1] AS building, coalesce(w.days, []) AS on_days
  FROM typed_scheduled s LEFT JOIN weekdays w ON s.row_id = w.row_id
  WHERE s.semester IS NOT NULL AND instr(s.location, ' ') > 1 AND lower(string_split(s.location, ' ')[1]) <> 'online'),
rooms AS (
  SELECT semester, building, location, max(capacity) AS size FROM placed WHERE capacity > 0 GROUP BY ALL),
overfull AS (
  SELECT p.*, r.size AS room_size FROM placed p JOIN rooms r USING (semester, building, location)
  WHERE p.enrolled > r.size AND len(p.on_days) > 0),
free AS (
  SELECT o.row_id, r.location, r.size
  FROM overfull o JOIN rooms r ON o.semester = r.semester AND o.building = r.building AND r.size >= o.enrolled
  WHERE NOT EXISTS (
    SELECT 1 FROM placed p
    WHERE p.semester = o.semester AND p.location = r.location AND p.time_slot = o.time_slot
      AND list_has_any(p.on_days, o.on_days))),
best AS (SELECT * FROM free QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY size, location) = 1)
SELECT o.row_id, o.semester, o.location, o.enrolled, o.room_size, b.location AS new_location, b.size AS new_size
FROM overfull o LEFT JOIN best b ON o.row_id = b.row_id
