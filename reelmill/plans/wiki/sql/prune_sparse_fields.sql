WITH filled AS (
    SELECT field, count(*) FILTER (kind != 'null' AND copies IS NOT NULL) AS filled_count
    FROM merge_synonym_fields
    LEFT JOIN first_record_per_film USING (record_no)
    WHERE field != 'imdb_id'
    GROUP BY field
    UNION ALL
    SELECT 'imdb_id', count(imdb_id) FROM first_record_per_film HAVING count(*) > 0
), counted AS (
    SELECT *, (SELECT count(*) FROM first_record_per_film) AS row_count FROM filled
)
SELECT field, row_count, row_count - filled_count AS null_count, 10 * null_count < 9 * row_count AS kept
FROM counted
