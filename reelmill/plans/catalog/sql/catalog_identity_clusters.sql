WITH RECURSIVE identifiers AS (
    SELECT line_no, id::VARCHAR AS identifier FROM clean_catalog WHERE id IS NOT NULL
    UNION ALL
    SELECT line_no, imdb_id FROM clean_catalog WHERE regexp_full_match(imdb_id, 'tt\d{7,}') AND imdb_id != 'tt0000000'
), to_first AS (
    SELECT line_no, min(line_no) OVER (PARTITION BY identifier) AS other FROM identifiers
), links AS (
    SELECT line_no, other FROM to_first UNION SELECT other, line_no FROM to_first
), reached (line_no, origin) AS (
    SELECT line_no, line_no FROM clean_catalog
    UNION
    SELECT other, origin FROM reached JOIN links USING (line_no) WHERE origin < other
)
SELECT line_no, min(origin) AS cluster_line_no, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY line_no
