SELECT
    person,
    kaggle_id,
    row_number() OVER career AS film_no,
    release_date,
    revenue,
    (release_date - lag(release_date) OVER career)::INTEGER AS days_since_previous,
    avg(revenue) FILTER (revenue > 0) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS earlier_mean_revenue
FROM distinct_films
JOIN film_credits USING (imdb_id)
WHERE credit = 'director' AND release_date IS NOT NULL
WINDOW career AS (PARTITION BY person ORDER BY release_date, kaggle_id)
