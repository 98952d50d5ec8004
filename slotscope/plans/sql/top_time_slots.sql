SELECT arg_max_null(semester, concat_ws('_', semester, time_slot)) AS semester,
       arg_max_null(time_slot, concat_ws('_', semester, time_slot)) AS time_slot,
       n_sections
FROM (SELECT semester, time_slot, count(*) AS n_sections
      FROM scheduled_rows GROUP BY semester, time_slot)
GROUP BY n_sections
ORDER BY n_sections DESC
LIMIT 10
