WITH counted AS (
    SELECT movie_id, rating, count(*) OVER (PARTITION BY movie_id, rating) AS alike FROM latest_ratings
)
SELECT
    kaggle_id,
    title,
    vote_average,
    count(rating) AS rater_count,
    avg(rating) AS mean_rating,
    median(rating) AS median_rating,
    stddev_pop(rating) AS stddev_rating,
    first(rating ORDER BY alike DESC, rating DESC) AS top_rating
FROM distinct_films
LEFT JOIN counted ON movie_id = kaggle_id
GROUP BY kaggle_id, title, vote_average
