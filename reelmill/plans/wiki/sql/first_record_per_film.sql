SELECT min(record_no) AS record_no, imdb_id, count(*) AS copies
FROM page_verdicts
WHERE scrape = 'first' AND verdict = 'admitted'
GROUP BY imdb_id
