WITH dated AS (
    SELECT movie_id, rating, date_trunc('month', make_timestamp(1000000 * epoch_seconds))::DATE AS month_start
    FROM valid_ratings
)
SELECT DISTINCT
    movie_id,
    month_start,
    count(*) OVER this_month AS rating_count,
    avg(rating) OVER this_month AS mean_rating,
    count(*) OVER so_far AS running_count,
    avg(rating) OVER so_far AS running_mean
FROM dated
WINDOW this_month AS (PARTITION BY movie_id, month_start), so_far AS (PARTITION BY movie_id ORDER BY month_start)
