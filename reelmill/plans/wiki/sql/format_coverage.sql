SELECT field, form, count(value_text) AS value_count, count(*) FILTER (is_match) AS match_count
FROM format_tests
GROUP BY field, form
