-- Each known format against each text of its field; a format without texts keeps one empty row.
WITH forms (field, form, pattern) AS (
    VALUES
        ('Box office', 'strict_word', '(?i)\$\d+\.?\d*[\s\pZ]*[mb]illion'),
        ('Box office', 'strict_grouped', '\$\d{1,3}(?:,\d{3})+'),
        ('Budget', 'word', NULL),
        ('Budget', 'grouped', NULL),
        ('Running time', 'minutes_only', '(?i)^\d*[\s\pZ]*minutes\n?$'),
        ('Running time', 'leading_minutes', '(?i)^\d*[\s\pZ]*m'),
        ('Running time', 'any_minutes', '(?i)m')
)
SELECT
    field,
    form,
    record_no,
    text.value_text,
    CASE form
        WHEN 'word' THEN has_word_form
        WHEN 'grouped' THEN has_grouped_form
        ELSE regexp_matches(text.value_text, pattern)
    END AS is_match
FROM forms
LEFT JOIN free_texts AS text USING (field)
LEFT JOIN money_steps USING (record_no, field)
