SELECT id, update_no, imdb_id, title, budget, revenue, runtime, popularity, release_date, vote_count
FROM catalog_versions
WHERE age = 1 AND adult = 'False'
