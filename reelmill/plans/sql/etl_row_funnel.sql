SELECT 'wiki_read' AS stage, count(*) AS row_count FROM wiki_records
UNION ALL SELECT 'wiki_admitted', count(*) FROM admit_film_records WHERE verdict = 'admitted'
UNION ALL SELECT 'wiki_deduplicated', count(*) FROM first_record_per_film
UNION ALL SELECT 'catalog_read', count(*) FROM film_catalog
UNION ALL SELECT 'catalog_kept', count(*) FROM clean_catalog
UNION ALL SELECT 'joined', count(*) FROM match_sources
UNION ALL SELECT 'null_id_pairs', count(*) FROM clean_catalog
    WHERE imdb_id IS NULL AND EXISTS (SELECT 1 FROM clean_wiki AS wiki WHERE wiki.imdb_id IS NULL)
UNION ALL SELECT 'date_conflicts', count(*) FROM date_conflicts
UNION ALL SELECT 'movies', count(*) FROM build_movies
UNION ALL SELECT 'movies_unrated', count(*) FROM run_etl WHERE histogram_total = 0
UNION ALL SELECT 'ratings_read', count(*) FROM ratings
UNION ALL SELECT 'ratings_counted', coalesce(sum(histogram_total), 0)::BIGINT
    FROM (SELECT DISTINCT kaggle_id, histogram_total FROM run_etl)
