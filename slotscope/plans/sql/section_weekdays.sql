SELECT row_id, semester, meeting_no, weekday FROM typed_weekdays
