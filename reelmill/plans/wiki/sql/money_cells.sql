-- Each money text after every step. DuckDB has no look-ahead, so the character after a dash is put
-- back, and a space before a scale word becomes U+2063, which a grouped amount may not end at.
WITH cleared AS (
    SELECT
        *,
        regexp_replace(value_text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS collapsed,
        if(field = 'Budget', regexp_replace(collapsed, '\[\d+\][\s\pZ]*', '', 'g'), collapsed) AS uncited
    FROM merged_cells
    WHERE field IN ('Box office', 'Budget')
), searched AS (
    SELECT
        *,
        '(?i)\$[\s\pZ]*\d+\.?\d*[\s\pZ\x{2063}]*[mb]illi?on' AS word_form,
        '(\$[\s\pZ]*\d{1,3}(?:[,.]\d{3})+)(?:[^\x{2063}]|$)' AS grouped_form,
        regexp_replace(collapsed, '(?i)[\s\pZ]([mb]illion)', chr(8291) || '\1', 'g') AS marked_collapsed,
        regexp_replace(uncited, '(?i)[\s\pZ]([mb]illion)', chr(8291) || '\1', 'g') AS marked,
        nullif(regexp_extract(marked, word_form || '|' || grouped_form, 1), '') AS grouped_token,
        coalesce(grouped_token, nullif(regexp_extract(uncited, word_form), '')) AS token
    FROM cleared
)
SELECT
    scrape,
    record_no,
    field,
    value_text,
    collapsed,
    uncited,
    token,
    if(token IS NULL, NULL, grouped_token IS NULL) AS is_word_form,
    regexp_matches(marked_collapsed, word_form) AS has_word_form,
    regexp_matches(marked_collapsed, grouped_form) AS has_grouped_form,
    try_cast(regexp_replace(token, '[^\d.]', '', 'g') AS DOUBLE)
        * CASE WHEN token ILIKE '%m%' THEN 1e6 WHEN token ILIKE '%b%' THEN 1e9 ELSE 1 END AS dollars
FROM searched
