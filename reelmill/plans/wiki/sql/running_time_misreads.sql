WITH readings AS (
    SELECT
        *,
        lower(regexp_replace(value_text, '[\s\pZ]', ' ', 'g')) AS spaced,
        regexp_replace(spaced, '\b(\d),(\d{3})\b', '\1\2', 'g') AS plain,
        regexp_extract(plain, '^ *(\d+):(\d\d):\d\d', ['hours', 'minutes']) AS clock,
        regexp_extract(plain, '^ *(\d):([0-5]\d) *(?:h|$)', ['hours', 'minutes']) AS short_clock,
        regexp_extract(plain, '(\d+(?:\.\d+)?) *h[a-z]*[,.]? *(?:and +)?(\d*)', ['hours', 'minutes']) AS worded,
        coalesce(
            60 * try_cast(clock['hours'] AS DOUBLE) + try_cast(clock['minutes'] AS DOUBLE),
            60 * try_cast(short_clock['hours'] AS DOUBLE) + try_cast(short_clock['minutes'] AS DOUBLE),
            60 * try_cast(worded['hours'] AS DOUBLE) + coalesce(try_cast(worded['minutes'] AS DOUBLE), 0),
            try_cast(regexp_extract(plain, '(\d+(?:\.\d+)?) *m', 1) AS DOUBLE),
            try_cast(regexp_extract(plain, '^ *(\d{1,3}(?:\.\d+)?) *$', 1) AS DOUBLE)
        ) AS full_minutes
    FROM duration_cells
    JOIN first_record_per_film USING (record_no)
    WHERE scrape = 'first'
)
SELECT record_no, value_text, running_time AS default_minutes, full_minutes
FROM readings
WHERE running_time IS DISTINCT FROM full_minutes
