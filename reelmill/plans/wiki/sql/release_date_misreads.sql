SELECT record_no, value_text, default_date, full_date
FROM date_cells
JOIN first_record_per_film USING (record_no)
WHERE scrape = 'first' AND default_date IS DISTINCT FROM full_date
