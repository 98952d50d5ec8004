-- Class rows with a known location, day code and time slot.
SELECT * FROM class_rows
WHERE location IS NOT NULL AND days IS NOT NULL AND time_slot IS NOT NULL
  AND lower(location) NOT IN ('', 'unknown')
  AND lower(days) NOT IN ('', 'unkwn')
  AND lower(time_slot) NOT IN ('', 'unknown')
