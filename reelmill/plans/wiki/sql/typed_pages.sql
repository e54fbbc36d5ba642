-- Every film record of any scrape with the columns of the cleaned table.
WITH plain AS (
    SELECT
        scrape,
        record_no,
        any_value(value_text) FILTER (field = 'url') AS url,
        any_value(value_text) FILTER (field = 'imdb_link') AS imdb_link,
        any_value(value_text) FILTER (field = 'title') AS title,
        any_value(value_list) FILTER (field = 'Language') AS languages,
        any_value(value_list) FILTER (field = 'Production company(s)') AS production_companies,
        any_value(value_list) FILTER (field = 'Country') AS country,
        any_value(value_list) FILTER (field = 'Distributor') AS distributor,
        any_value(value_list) FILTER (field = 'Producer(s)') AS producers,
        any_value(value_list) FILTER (field = 'Director') AS director,
        any_value(value_list) FILTER (field = 'Starring') AS starring,
        any_value(value_list) FILTER (field = 'Cinematography') AS cinematography,
        any_value(value_list) FILTER (field = 'Editor(s)') AS editors,
        any_value(value_list) FILTER (field = 'Writer(s)') AS writers,
        any_value(value_list) FILTER (field = 'Composer(s)') AS composers,
        any_value(value_list) FILTER (field = 'Based on') AS based_on
    FROM merged_cells
    GROUP BY scrape, record_no
), money AS (
    SELECT
        scrape,
        record_no,
        any_value(dollars) FILTER (field = 'Box office') AS box_office,
        any_value(dollars) FILTER (field = 'Budget') AS budget
    FROM money_cells
    GROUP BY scrape, record_no
)
SELECT
    scrape, record_no, imdb_id, url, imdb_link, title, box_office, budget, default_date AS release_date, running_time,
    plain.* EXCLUDE (scrape, record_no, url, imdb_link, title)
FROM plain
JOIN page_verdicts USING (scrape, record_no)
LEFT JOIN money USING (scrape, record_no)
LEFT JOIN date_cells USING (scrape, record_no)
LEFT JOIN duration_cells USING (scrape, record_no)
