SELECT semester, time_slot, count(*) AS n_sections
FROM scheduled_rows
GROUP BY semester, time_slot
