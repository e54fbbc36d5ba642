-- Each running time text with the three groups of its first duration.
SELECT
    scrape,
    record_no,
    value_text,
    regexp_extract(value_text, '(\d+)[\s\pZ]*ho?u?r?s?[\s\pZ]*(\d*)|(\d+)[\s\pZ]*m', ['hours', 'extra', 'bare'])
        AS found,
    coalesce(try_cast(found['hours'] AS DOUBLE), 0) AS whole_hours,
    coalesce(try_cast(found['extra'] AS DOUBLE), 0) AS extra_minutes,
    coalesce(try_cast(found['bare'] AS DOUBLE), 0) AS bare_minutes,
    if(bare_minutes != 0, bare_minutes, 60 * whole_hours + extra_minutes) AS running_time
FROM merged_cells
WHERE field = 'Running time' AND value_text IS NOT NULL
