SELECT record_no, token, default_date AS release_date
FROM first_record_per_film
LEFT JOIN (SELECT * FROM date_cells WHERE scrape = 'first') USING (record_no)
