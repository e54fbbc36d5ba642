SELECT * FROM movie_rows WHERE kaggle_id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY kaggle_id)
