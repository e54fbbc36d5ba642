SELECT
    record_no,
    if(kind = 'string', value_text, NULL) AS imdb_link,
    imdb_id,
    CASE
        WHEN imdb_id IS NULL THEN 'no_id'
        WHEN length(regexp_extract(value_text, 'tt\d{7,}')) > 9 THEN 'cut_short'
        WHEN imdb_id = 'tt0000000' THEN 'placeholder'
    END AS problem
FROM merged_cells
JOIN page_verdicts USING (scrape, record_no)
WHERE scrape = 'first' AND field = 'imdb_link' AND problem IS NOT NULL
