SELECT record_no, whole_hours, extra_minutes, bare_minutes, running_time
FROM first_record_per_film
LEFT JOIN (SELECT * FROM duration_cells WHERE scrape = 'first') USING (record_no)
