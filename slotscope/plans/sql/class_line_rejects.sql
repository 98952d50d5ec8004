SELECT line_id, source_file, line_no, value, reason FROM (
  SELECT c.line_id, c.source_file, l.line_no, l.value,
         CASE WHEN c.n_fields < 11 THEN 'short'
              WHEN c.location IS NULL OR c.days IS NULL OR c.time_slot IS NULL
                OR lower(c.location) IN ('', 'unknown') OR lower(c.days) IN ('', 'unkwn')
                OR lower(c.time_slot) IN ('', 'unknown') THEN 'unscheduled'
              WHEN c.enrolled IS NULL THEN 'bad_enrolled'
              WHEN c.enrolled < 0 THEN 'negative_enrolled'
              WHEN c.capacity IS NULL THEN 'bad_capacity'
              WHEN c.capacity = 0 THEN 'zero_capacity' END AS reason
  FROM class_rows c JOIN section_lines l ON c.line_id = l.line_id)
WHERE reason IS NOT NULL
