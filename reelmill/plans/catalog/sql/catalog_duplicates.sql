WITH versions AS (
    SELECT DISTINCT * EXCLUDE (line_no) FROM clean_catalog
), differences AS (
    SELECT version.id, cell.key AS column_name, count(*) AS version_count, count(DISTINCT [cell.value]) > 1 AS differs
    FROM versions AS version, json_each(to_json(version)) AS cell
    GROUP BY version.id, cell.key
), repeats AS (
    SELECT id, count(*) AS row_count, min(line_no) AS first_line_no FROM clean_catalog GROUP BY id HAVING count(*) > 1
)
SELECT
    id,
    row_count,
    version_count,
    first_line_no,
    coalesce(list(column_name ORDER BY column_name) FILTER (differs), []) AS differing_columns
FROM repeats
JOIN differences USING (id)
GROUP BY id, row_count, version_count, first_line_no
