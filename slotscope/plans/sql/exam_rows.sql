-- Typed exam rows parsed from delivered lines (shared by the exam queries).
SELECT line_id, source_file, received_at AT TIME ZONE 'UTC' AS received_at, n_fields,
       regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS semester,
       regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dept,
       f[6] AS location,
       CASE WHEN regexp_full_match(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS enrolled
FROM (SELECT *, CAST(len(f) AS INTEGER) AS n_fields
      FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f
            FROM exam_lines))
