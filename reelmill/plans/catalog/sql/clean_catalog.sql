SELECT * EXCLUDE (adult, update_no, exported_at) FROM typed_exports WHERE line_no IS NOT NULL AND adult = 'False'
