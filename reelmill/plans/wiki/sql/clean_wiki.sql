SELECT * EXCLUDE (scrape)
FROM typed_pages
WHERE scrape = 'first' AND record_no IN (SELECT record_no FROM first_record_per_film)
