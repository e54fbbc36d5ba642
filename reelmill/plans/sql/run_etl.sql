SELECT
    imdb_id, kaggle_id, title, runtime, budget, revenue, release_date,
    list_sum([*COLUMNS('^rating_')])::BIGINT AS histogram_total,
    (SELECT count(*) FROM ratings WHERE movie_id = kaggle_id) AS stored_ratings
FROM movies_with_ratings
