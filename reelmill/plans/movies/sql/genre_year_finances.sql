WITH films AS (
    SELECT
        name AS genre,
        year(release_date)::INTEGER AS release_year,
        budget,
        revenue,
        budget > 0 AND revenue > 0 AS known
    FROM distinct_films
    LEFT JOIN (SELECT * FROM catalog_list_entries WHERE list_name = 'genres' AND entry_no = 1) USING (line_no)
)
SELECT
    ['genre_year', 'genre', 'year', 'all'][grouping(genre, release_year) + 1] AS grain,
    genre,
    release_year,
    count(*) AS film_count,
    count(*) FILTER (known) AS known_count,
    sum(budget) FILTER (known) AS total_budget,
    sum(revenue) FILTER (known) AS total_revenue,
    total_revenue / total_budget AS revenue_ratio
FROM films
GROUP BY CUBE (genre, release_year)
HAVING count(*) > 0
