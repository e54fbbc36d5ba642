WITH cells AS (
    SELECT 'film_catalog' AS table_name, column_name, cell
    FROM film_catalog UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'ratings', column_name, nullif(cell::VARCHAR, 'nan')
    FROM ratings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (user_id, movie_id, rating, epoch_seconds))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    null_count / row_count AS null_share
FROM cells
GROUP BY table_name, column_name
