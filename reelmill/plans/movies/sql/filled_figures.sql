SELECT line_no, record_no, imdb_id, measure, scraped AS value
FROM competing_figures
WHERE listed = 0 AND line_no NOT IN (SELECT line_no FROM date_conflicts)
