SELECT
    field,
    row_number() OVER (ORDER BY field) AS sort_no,
    count(*) AS record_count,
    count(*) FILTER (kind = 'string') AS string_count,
    count(*) FILTER (kind = 'list') AS list_count,
    count(*) FILTER (kind = 'null') AS null_count
FROM merge_synonym_fields
GROUP BY field
