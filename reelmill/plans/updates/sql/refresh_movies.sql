WITH stored_pages AS (
    SELECT 'old' AS side, 'first' AS scrape, record_no, (0, record_no) AS place
    FROM upsert_wiki_pages
    WHERE record_no IS NOT NULL
    UNION ALL
    SELECT
        'new',
        if(update_no IS NULL, 'first', 'later'),
        coalesce(update_no, record_no),
        if(record_no IS NULL, (1, update_no), (0, record_no))
    FROM upsert_wiki_pages
), first_pages AS (
    SELECT DISTINCT ON (side, imdb_id) side, scrape, record_no
    FROM stored_pages
    JOIN typed_pages USING (scrape, record_no)
    ORDER BY place
), stored_catalog AS (
    SELECT 'old' AS side, (line_no, update_no) AS origin FROM catalog_versions WHERE line_no IS NOT NULL
    UNION ALL
    SELECT 'new', (line_no, update_no) FROM catalog_versions WHERE age = 1
), films AS (
    SELECT page.side, pair.* EXCLUDE (scrape, record_no, line_no, update_no)
    FROM reconciled_pairs AS pair
    JOIN first_pages AS page USING (scrape, record_no)
    JOIN stored_catalog AS listed ON listed.side = page.side AND origin IS NOT DISTINCT FROM (line_no, update_no)
), distinct_states AS (
    SELECT DISTINCT * EXCLUDE (side) REPLACE (round(budget) AS budget, round(revenue) AS revenue) FROM films
)
SELECT
    kaggle_id,
    CASE
        WHEN side = 'old' THEN 'deleted'
        WHEN count(*) OVER (PARTITION BY kaggle_id) = 1 THEN 'inserted'
        WHEN states = 1 THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    imdb_id, title, wikipedia_url, runtime, budget, revenue, release_date, starring
FROM films
JOIN (SELECT kaggle_id, count(*) AS states FROM distinct_states GROUP BY kaggle_id) USING (kaggle_id)
QUALIFY side = min(side) OVER (PARTITION BY kaggle_id)
