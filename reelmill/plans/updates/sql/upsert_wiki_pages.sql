WITH named AS (
    SELECT scrape, record_no, scraped_at, record_json, value_text AS url
    FROM scraped_pages
    JOIN page_cells USING (scrape, record_no)
    WHERE field = 'url' AND kind = 'string' AND value_text != ''
), earliest AS (
    SELECT DISTINCT ON (url) * FROM named WHERE scrape = 'first' ORDER BY record_no
), latest AS (
    SELECT DISTINCT ON (url) * FROM named WHERE scrape = 'later' ORDER BY scraped_at DESC, record_no DESC
)
SELECT
    url,
    earliest.record_no,
    latest.record_no AS update_no,
    coalesce(latest.record_json, earliest.record_json) AS record_json
FROM earliest
FULL JOIN latest USING (url)
