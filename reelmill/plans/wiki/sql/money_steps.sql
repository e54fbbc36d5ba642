SELECT money.*
FROM money_cells AS money
JOIN first_record_per_film USING (record_no)
WHERE scrape = 'first' AND value_text IS NOT NULL
