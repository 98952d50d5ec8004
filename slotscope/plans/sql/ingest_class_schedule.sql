SELECT * FROM class_rows
