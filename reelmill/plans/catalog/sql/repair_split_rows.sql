WITH numbered AS (
    SELECT *, lead(line_no) OVER (ORDER BY line_no) AS next_line_no FROM film_catalog
)
SELECT
    head.line_no,
    tail.line_no AS tail_line_no,
    head.adult, head.belongs_to_collection, head.budget, head.genres, head.id, head.imdb_id,
    head.original_language, head.original_title,
    coalesce(head.overview, '') || chr(10) || tail.adult AS overview,
    tail.belongs_to_collection AS popularity,
    tail.budget AS production_companies,
    tail.genres AS production_countries,
    tail.id AS release_date,
    tail.imdb_id AS revenue,
    tail.original_language AS runtime,
    tail.original_title AS spoken_languages,
    tail.overview AS status,
    tail.popularity AS tagline,
    tail.production_companies AS title,
    tail.production_countries AS video,
    tail.release_date AS vote_average,
    tail.revenue AS vote_count
FROM numbered AS head
JOIN film_catalog AS tail ON tail.line_no = head.next_line_no
WHERE head.adult IN ('True', 'False')
    AND coalesce(
        head.popularity, head.production_companies, head.production_countries, head.release_date, head.revenue,
        head.runtime, head.spoken_languages, head.status, head.tagline, head.title, head.video, head.vote_average,
        head.vote_count
    ) IS NULL
    AND tail.adult NOT IN ('True', 'False')
    AND coalesce(
        tail.runtime, tail.spoken_languages, tail.status, tail.tagline, tail.title, tail.video, tail.vote_average,
        tail.vote_count
    ) IS NULL
