WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.person, b.person AS other
    FROM film_credits AS a
    JOIN film_credits AS b USING (imdb_id, credit)
    WHERE credit = 'starring' AND a.person != b.person
), scores AS (
    SELECT 0 AS iteration, person, count(*) AS costar_count, 1 / count(*) OVER () AS share, share AS score
    FROM neighbours
    GROUP BY person
    UNION ALL
    SELECT iteration + 1, other, count(*), share, 0.15 * share + 0.85 * sum(score / costar_count)
    FROM scores
    JOIN neighbours USING (person)
    WHERE iteration < 20
    GROUP BY iteration, other, share
)
SELECT person, costar_count, score FROM scores WHERE iteration = 20
