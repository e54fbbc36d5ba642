WITH audiences AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS size FROM latest_ratings
), pairs AS (
    SELECT
        a.movie_id,
        b.movie_id AS other_movie_id,
        count(*) AS shared_raters,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences AS a
    JOIN audiences AS b USING (user_id)
    WHERE a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
    HAVING count(*) >= 5
)
SELECT
    movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INTEGER AS rank_no,
    other_movie_id,
    shared_raters,
    similarity
FROM pairs
QUALIFY rank_no <= 10
