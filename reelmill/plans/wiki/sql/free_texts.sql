SELECT record_no, field, value_text
FROM first_record_cells
WHERE field IN ('Box office', 'Budget', 'Release date', 'Running time') AND value_text IS NOT NULL
