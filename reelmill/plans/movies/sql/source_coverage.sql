SELECT
    imdb_id,
    coalesce(copies, 0) AS wiki_copies,
    coalesce(lines, 0) AS catalog_rows,
    CASE
        WHEN lines IS NULL THEN 'wiki_only'
        WHEN copies IS NULL THEN 'catalog_only'
        WHEN lines = 1 THEN 'matched'
        ELSE 'fan_out'
    END AS coverage
FROM first_record_per_film
FULL JOIN (SELECT imdb_id, count(*) AS lines FROM clean_catalog GROUP BY imdb_id) USING (imdb_id)
WHERE imdb_id IS NOT NULL
