-- Every scraped record. Its page is null unless the text is a JSON object.
SELECT *, if(json_type(if(json_valid(record_json), record_json, NULL)) = 'OBJECT', record_json, NULL) AS page
FROM (
    SELECT 'first' AS scrape, record_no, NULL::TIMESTAMP AS scraped_at, record_json FROM wiki_records
    UNION ALL
    SELECT 'later', update_no, scraped_at, record_json FROM wiki_updates
)
