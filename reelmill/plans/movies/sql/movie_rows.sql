-- The film table with the source rows of each film.
SELECT * EXCLUDE (scrape, update_no)
FROM reconciled_pairs
WHERE scrape = 'first' AND line_no IS NOT NULL AND record_no IN (SELECT record_no FROM first_record_per_film)
