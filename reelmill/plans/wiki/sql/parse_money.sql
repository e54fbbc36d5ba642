SELECT record_no, box_office, budget FROM clean_wiki
