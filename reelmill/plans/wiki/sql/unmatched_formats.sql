SELECT record_no, field, value_text
FROM format_tests
WHERE form NOT IN ('minutes_only', 'any_minutes')
GROUP BY record_no, field, value_text
HAVING NOT bool_or(is_match)
