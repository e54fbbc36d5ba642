WITH film_genres AS (
    SELECT DISTINCT kaggle_id, name AS genre
    FROM distinct_films
    JOIN catalog_list_entries USING (line_no)
    WHERE list_name = 'genres' AND name != ''
)
SELECT
    genre,
    row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, rater_count DESC, kaggle_id)::INTEGER AS rank_no,
    kaggle_id,
    title,
    rater_count,
    mean_rating
FROM film_genres
JOIN film_rating_summary USING (kaggle_id)
WHERE rater_count >= 20
QUALIFY rank_no <= 10
