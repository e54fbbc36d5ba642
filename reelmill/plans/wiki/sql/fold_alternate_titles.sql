SELECT record_no, field AS alt_key, value_list AS titles FROM film_cells WHERE scrape = 'first' AND is_alternate_title
