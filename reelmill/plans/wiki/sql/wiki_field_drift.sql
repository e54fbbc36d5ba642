WITH counts AS (
    SELECT field, count(*) FILTER (scrape = 'first') AS old_count, count(*) FILTER (scrape = 'later') AS new_count
    FROM film_cells
    GROUP BY field
)
SELECT
    *,
    old_count / (SELECT nullif(count(*), 0) FROM page_verdicts WHERE verdict = 'admitted' AND scrape = 'first')
        AS old_share,
    new_count / (SELECT nullif(count(*), 0) FROM page_verdicts WHERE verdict = 'admitted' AND scrape = 'later')
        AS new_share,
    CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'gone' ELSE 'both' END AS drift
FROM counts
