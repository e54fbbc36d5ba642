-- Each release date text, read by the default forms and by the fuller ones.
WITH tokens AS (
    SELECT
        *,
        '(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\pZ]' AS month,
        month || '[123]\d,[\s\pZ]\d{4}|\d{4}.[01]\d.[123]\d|' || month || '\d{4}|\d{4}' AS default_forms,
        month || '\d\d?,[\s\pZ]\d{4}|\d\d?[\s\pZ]' || month || '\d{4}|\d{4}[-/.]\d\d[-/.]\d\d|'
            || month || '\d{4}|\d{4}' AS full_forms,
        [nullif(regexp_extract(value_text, forms), '') FOR forms IN [default_forms, full_forms]] AS found
    FROM merged_cells
    WHERE field = 'Release date'
), parsed AS (
    SELECT
        *,
        [
            regexp_replace(regexp_replace(token, '^(\d{4}).(\d\d).(\d\d)$', '\1-\2-\3'), '[\s\pZ]', ' ', 'g')
            FOR token IN found
        ] AS plain,
        [try_strptime(token, ['%B %d, %Y', '%d %B %Y', '%Y-%m-%d', '%B %Y', '%Y'])::DATE FOR token IN plain] AS days
    FROM tokens
)
SELECT
    scrape,
    record_no,
    value_text,
    found[1] AS token,
    if(year(days[1]) > 0, days[1], NULL) AS default_date,
    if(year(days[2]) > 0, days[2], NULL) AS full_date
FROM parsed
