WITH amounts AS (
    SELECT
        *,
        regexp_extract(
            regexp_replace(regexp_replace(value_text, '[\s\pZ]', ' ', 'g'), '\[\d+\] *', '', 'g'),
            '(?i)\$ *(?:\d+(?:[,.]\d+)* *(k|thousand|m|mn|mil|b|bn|[mb]illi?ons?|trillions?)? *'
                || '(?:[-—–]|to) *(?:US)?\$? *)?(\d+(?:[,.]\d+)*) *([a-z]*)',
            ['lower_scale', 'number', 'word']
        ) AS found,
        found['number'] AS number,
        try_cast(CASE
            WHEN number SIMILAR TO '(\d+|\d{1,3}(,\d{3})+)(\.\d+)?' THEN replace(number, ',', '')
            WHEN number SIMILAR TO '\d{1,3}(\.\d{3})+' THEN replace(number, '.', '')
            WHEN number SIMILAR TO '\d+,\d\d?' THEN replace(number, ',', '.')
        END AS DOUBLE) * CASE
            WHEN lower(found['word']) IN ('k', 'thousand') THEN 1e3
            WHEN lower(found['word']) SIMILAR TO 'm|mn|mil|milli?ons?' THEN 1e6
            WHEN lower(found['word']) SIMILAR TO 'b|bn|billi?ons?' THEN 1e9
            WHEN lower(found['word']) SIMILAR TO 'trillions?' THEN 1e12
            WHEN found['lower_scale'] = '' THEN 1
        END AS full_dollars
    FROM money_steps
)
SELECT record_no, field, value_text, dollars AS default_dollars, full_dollars
FROM amounts
WHERE dollars IS DISTINCT FROM full_dollars
