WITH lists AS (
    UNPIVOT (SELECT * FROM build_movies)
    ON director, producers, writers, starring, cinematography, editors, composers
    INTO NAME credit VALUE people
), mentions AS (
    SELECT imdb_id, credit, trim(unnest(people), ' ') AS person, generate_subscripts(people, 1) AS place FROM lists
)
SELECT imdb_id, credit, person, min(place)::INTEGER AS billing_no
FROM mentions
WHERE person != ''
GROUP BY imdb_id, credit, person
