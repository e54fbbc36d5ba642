SELECT record_no, field, kind, value_text
FROM first_record_cells
WHERE field IN ('Box office', 'Budget', 'Release date', 'Running time') AND kind NOT IN ('string', 'null')
