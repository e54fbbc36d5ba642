-- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
WITH titled AS (
    SELECT
        record_no,
        line_no,
        year(release_date) AS year,
        regexp_extract_all(regexp_replace(lower(title), '\((\d{4} )?film\)$', ''), '[\pL\p{Nd}]') AS letters
    FROM (
        SELECT record_no, title, release_date FROM typed_pages WHERE scrape = 'first' AND imdb_id IS NULL
        UNION ALL BY NAME
        SELECT line_no, title, release_date FROM clean_catalog
    )
), pairs AS (
    SELECT
        page.record_no,
        film.line_no,
        list_sort(list_distinct(page.letters || film.letters)) AS alphabet,
        levenshtein(
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN page.letters], ''),
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN film.letters], '')
        )::INTEGER AS edits
    FROM titled AS page
    JOIN titled AS film ON film.year BETWEEN page.year - 1 AND page.year + 1
    WHERE page.record_no IS NOT NULL AND film.line_no IS NOT NULL AND len(page.letters) > 0 AND len(film.letters) > 0
)
SELECT record_no, count(edits) AS candidates, first(line_no ORDER BY edits, line_no) AS line_no, min(edits) AS distance
FROM (SELECT record_no FROM titled WHERE record_no IS NOT NULL)
LEFT JOIN (SELECT * FROM pairs WHERE edits <= 2) USING (record_no)
GROUP BY record_no
