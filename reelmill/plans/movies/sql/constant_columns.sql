WITH films AS (
    SELECT movie.* EXCLUDE (record_no, line_no), status, video
    FROM movie_rows AS movie
    JOIN clean_catalog USING (line_no)
)
SELECT
    cell.key AS column_name,
    count(DISTINCT [cell.value]) = 1 AS is_constant,
    count(*) FILTER (cell.type = 'NULL') AS null_count
FROM films AS film, json_each(to_json(film)) AS cell
GROUP BY cell.key
