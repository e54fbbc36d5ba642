SELECT * EXCLUDE (record_no, line_no) FROM movie_rows
