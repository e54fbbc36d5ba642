SELECT record_no, merged_field AS field, kept.field AS kept_key, lost.field AS lost_key, lost.value_text AS lost_text
FROM film_cells AS kept
JOIN film_cells AS lost USING (scrape, record_no, merged_field)
WHERE scrape = 'first' AND merged_field != 'alt_titles' AND kept.place = 1 AND lost.place > 1
