SELECT row_id, n_fields, semester, dept, location, days, time_slot, course, enrolled, capacity
FROM typed_scheduled
