SELECT
    measure,
    count(line_no) - count(listed) AS catalog_null,
    count(*) FILTER (listed = 0) AS catalog_zero,
    count(*) FILTER (listed = 0 AND scraped > 0) AS fillable,
    count(*) FILTER (listed > 0 AND scraped > 0) AS compared,
    count(*) FILTER (listed > 0 AND scraped > 0 AND 10 * abs(round(listed) - round(scraped)) <= round(listed))
        AS agreeing,
    nullif(corr(listed, scraped) FILTER (listed > 0 AND scraped > 0), 'NaN'::DOUBLE) AS correlation
FROM (SELECT unnest(['runtime', 'budget', 'revenue']) AS measure)
LEFT JOIN competing_figures USING (measure)
GROUP BY measure
