SELECT record_no, value_text FROM format_tests WHERE form = 'minutes_only' AND NOT is_match
