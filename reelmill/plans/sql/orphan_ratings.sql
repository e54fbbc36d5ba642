SELECT
    movie_id,
    count(*) AS rating_rows,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM typed_exports AS film WHERE id = movie_id AND film.line_no IS NOT NULL)
            THEN 'not_in_catalog'
        WHEN NOT EXISTS (SELECT 1 FROM clean_catalog WHERE id = movie_id) THEN 'filtered_out'
        WHEN NOT EXISTS (SELECT 1 FROM match_sources WHERE id = movie_id) THEN 'no_wiki_match'
        ELSE 'date_conflict'
    END AS reason
FROM ratings
ANTI JOIN build_movies ON kaggle_id = movie_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
