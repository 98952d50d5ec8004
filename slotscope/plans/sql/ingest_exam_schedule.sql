SELECT * FROM exam_rows
