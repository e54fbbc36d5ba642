SELECT
    user_id, movie_id, rating, epoch_seconds, arrived_at, imdb_id, title,
    CASE
        WHEN kaggle_id IS NULL THEN 'unknown_film'
        WHEN rated_at::DATE < release_date THEN 'before_release'
        ELSE 'ok'
    END AS verdict
FROM timed_feed
LEFT JOIN distinct_films ON kaggle_id = movie_id
