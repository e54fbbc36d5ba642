SELECT record_no, field, kind, value_text FROM merged_cells WHERE scrape = 'first'
