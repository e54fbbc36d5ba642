-- One row per page and top-level key.
SELECT
    scrape,
    record_no,
    cell.key AS field,
    CASE cell.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'list'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS kind,
    CASE
        WHEN kind = 'list' THEN json_extract_string(cell.value, '$[*]')
        WHEN kind NOT IN ('object', 'null') THEN [json_extract_string(cell.value, '$')]
    END AS value_list,
    CASE WHEN value_list IS NOT NULL THEN coalesce(array_to_string(value_list, ' '), '') END AS value_text
FROM scraped_pages, json_each(page) AS cell
