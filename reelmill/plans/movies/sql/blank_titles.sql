SELECT line_no, record_no, imdb_id, title_kaggle, title_wiki FROM match_sources WHERE coalesce(title_kaggle, '') = ''
