-- Typed class rows parsed from delivered lines (shared by the class queries).
SELECT line_id, source_file, received_at AT TIME ZONE 'UTC' AS received_at, n_fields,
       f[4] AS semester, f[5] AS dept, f[6] AS location, f[7] AS days,
       f[8] AS time_slot, f[9] AS course,
       CASE WHEN regexp_full_match(f[greatest(n_fields - 2, 9) + 1], '[+-]?[0-9]+')
            THEN TRY_CAST(f[greatest(n_fields - 2, 9) + 1] AS INTEGER) END AS enrolled,
       CASE WHEN regexp_full_match(f[greatest(n_fields - 1, 10) + 1], '[+-]?[0-9]+')
            THEN TRY_CAST(f[greatest(n_fields - 1, 10) + 1] AS INTEGER) END AS capacity
FROM (SELECT *, CAST(len(f) AS INTEGER) AS n_fields
      FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f
            FROM section_lines))
