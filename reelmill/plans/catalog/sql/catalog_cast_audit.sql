WITH audited AS (
    SELECT unnest(['budget', 'id', 'popularity', 'release_date']) AS column_name
), cells AS (
    SELECT
        line_no,
        unnest(['budget', 'id', 'popularity', 'release_date']) AS column_name,
        unnest([raw.budget, raw.id, raw.popularity, raw.release_date]) AS cell,
        unnest([typed.budget IS NULL, typed.id IS NULL, typed.popularity IS NULL, typed.release_date IS NULL])
            AS untyped
    FROM film_catalog AS raw
    JOIN clean_catalog AS typed USING (line_no)
)
SELECT
    column_name,
    count(line_no) - count(cell) AS null_count,
    count(cell) FILTER (untyped) AS bad_count,
    min(line_no) FILTER (untyped AND cell IS NOT NULL) AS first_bad_line,
    arg_min(cell, line_no) FILTER (untyped AND cell IS NOT NULL) AS first_bad_value,
    bad_count = 0 AND (column_name != 'budget' OR null_count = 0) AS converted
FROM audited
LEFT JOIN cells USING (column_name)
GROUP BY column_name
