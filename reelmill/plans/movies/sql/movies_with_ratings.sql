WITH counts AS (
    SELECT
        movie_id,
        count(user_id) FILTER (rating = 0.5) AS rating_0_5,
        count(user_id) FILTER (rating = 1.0) AS rating_1_0,
        count(user_id) FILTER (rating = 1.5) AS rating_1_5,
        count(user_id) FILTER (rating = 2.0) AS rating_2_0,
        count(user_id) FILTER (rating = 2.5) AS rating_2_5,
        count(user_id) FILTER (rating = 3.0) AS rating_3_0,
        count(user_id) FILTER (rating = 3.5) AS rating_3_5,
        count(user_id) FILTER (rating = 4.0) AS rating_4_0,
        count(user_id) FILTER (rating = 4.5) AS rating_4_5,
        count(user_id) FILTER (rating = 5.0) AS rating_5_0
    FROM ratings
    GROUP BY movie_id
)
SELECT movie.*, coalesce(COLUMNS('^rating_'), 0)
FROM build_movies AS movie
LEFT JOIN counts ON movie_id = kaggle_id
