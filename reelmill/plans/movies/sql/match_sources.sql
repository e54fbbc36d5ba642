SELECT
    line_no, record_no, imdb_id, id,
    wiki.title AS title_wiki, film.title AS title_kaggle,
    running_time, runtime,
    wiki.budget AS budget_wiki, film.budget AS budget_kaggle,
    box_office, revenue,
    wiki.release_date AS release_date_wiki, film.release_date AS release_date_kaggle
FROM clean_wiki AS wiki
JOIN clean_catalog AS film USING (imdb_id)
