SELECT c.line_id, c.source_file, l.line_no, c.received_at, c.n_fields, c.semester, c.dept, c.location,
       c.days, c.time_slot, c.course, c.enrolled, c.capacity
FROM class_rows c JOIN section_lines l ON c.line_id = l.line_id
WHERE c.received_at = (SELECT max(received_at AT TIME ZONE 'UTC') FROM section_lines s WHERE s.source_file = c.source_file)
