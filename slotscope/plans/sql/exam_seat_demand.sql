SELECT semester, split_part(location, ' ', 1) AS building, count(*) AS n_exams,
       CAST(sum(enrolled) AS BIGINT) AS seats, max(enrolled) AS largest_exam
FROM exam_sittings
WHERE enrolled >= 0 AND n_fields <= 14
GROUP BY semester, building
