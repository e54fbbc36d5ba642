-- One row per film record of any scrape and standard field.
SELECT
    scrape,
    record_no,
    merged_field AS field,
    if(is_alternate_title, 'object', kind) AS kind,
    if(is_alternate_title, NULL, value_text) AS value_text,
    value_list
FROM film_cells
WHERE place = 1
