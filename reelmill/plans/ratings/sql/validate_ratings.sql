SELECT
    *,
    CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN movie_id IS NULL THEN 'no_movie'
        WHEN rating IS NULL OR isnan(rating) THEN 'no_rating'
        WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'off_scale'
        WHEN epoch_seconds IS NULL THEN 'no_time'
        ELSE 'bad_time'
    END AS reason
FROM ratings
ANTI JOIN valid_ratings USING (line_no)
