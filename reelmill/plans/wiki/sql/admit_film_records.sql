SELECT record_no, verdict FROM page_verdicts WHERE scrape = 'first'
