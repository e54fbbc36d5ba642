WITH winners AS (
    SELECT *
    FROM (SELECT * FROM latest_ratings UNION ALL BY NAME SELECT * FROM valid_feed)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY epoch_seconds DESC, arrived_at DESC NULLS LAST, rating DESC
    ) = 1
)
SELECT
    user_id,
    movie_id,
    winners.rating,
    winners.epoch_seconds,
    CASE
        WHEN earlier.rating IS NULL THEN 'inserted'
        WHEN earlier.rating != winners.rating OR earlier.epoch_seconds != winners.epoch_seconds THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM winners
LEFT JOIN latest_ratings AS earlier USING (user_id, movie_id)
