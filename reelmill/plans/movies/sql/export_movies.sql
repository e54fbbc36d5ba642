SELECT row_number() OVER (ORDER BY record_no, line_no) - 1 AS row_index, * EXCLUDE (record_no, line_no) FROM movie_rows
