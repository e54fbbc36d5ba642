SELECT user_id, movie_id, rating, epoch_seconds, line_no, count(*) OVER pair AS version_count
FROM valid_ratings
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY epoch_seconds DESC, line_no DESC) = 1
