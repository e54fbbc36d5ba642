-- The merged cells of the first record of each title id.
SELECT cell.*
FROM merged_cells AS cell
JOIN first_record_per_film USING (record_no)
WHERE scrape = 'first'
