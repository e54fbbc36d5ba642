SELECT record_no, wiki.imdb_id, copies, box_office, budget, release_date, running_time
FROM clean_wiki AS wiki
JOIN first_record_per_film USING (record_no)
