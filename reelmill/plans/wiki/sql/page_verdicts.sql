-- Each record's verdict and title id.
SELECT
    scrape,
    record_no,
    CASE
        WHEN any_value(page) IS NULL THEN 'unreadable'
        WHEN count(*) FILTER (field IN ('Director', 'Directed by')) = 0 THEN 'no_director'
        WHEN count(*) FILTER (field = 'imdb_link') = 0 THEN 'no_link'
        WHEN count(*) FILTER (field = 'No. of episodes') > 0 THEN 'series'
        ELSE 'admitted'
    END AS verdict,
    nullif(regexp_extract(max(value_text) FILTER (field = 'imdb_link' AND kind = 'string'), 'tt\d{7}'), '') AS imdb_id
FROM scraped_pages
LEFT JOIN page_cells USING (scrape, record_no)
GROUP BY scrape, record_no
