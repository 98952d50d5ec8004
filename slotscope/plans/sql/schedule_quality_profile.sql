SELECT semester, count(*) AS n_lines,
       count(*) FILTER (WHERE location IS NULL OR days IS NULL OR time_slot IS NULL
                        OR lower(location) IN ('', 'unknown') OR lower(days) IN ('', 'unkwn')
                        OR lower(time_slot) IN ('', 'unknown')) AS n_unscheduled,
       count(*) FILTER (WHERE enrolled IS NULL) AS n_bad_enrolled,
       count(*) FILTER (WHERE enrolled < 0) AS n_negative_enrolled,
       count(*) FILTER (WHERE capacity = 0) AS n_zero_capacity,
       count(*) FILTER (WHERE capacity < 0) AS n_negative_capacity,
       count(*) FILTER (WHERE n_fields > 11) AS n_wide,
       count(*) FILTER (WHERE n_fields < 11) AS n_short,
       count(*) FILTER (WHERE capacity > 0 AND enrolled > capacity) AS n_over_capacity
FROM class_rows
GROUP BY semester
