-- One row per matched pair and figure that both sources give.
SELECT
    line_no,
    record_no,
    imdb_id,
    unnest(['runtime', 'budget', 'revenue']) AS measure,
    unnest([runtime, budget_kaggle, revenue]) AS listed,
    unnest([running_time, budget_wiki, box_office]) AS scraped
FROM match_sources
