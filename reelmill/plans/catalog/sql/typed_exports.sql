-- Every record of the first and of later exports, typed.
SELECT * REPLACE (
    try_cast(regexp_extract(budget, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS budget,
    try_cast(regexp_extract(id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS id,
    try_cast(regexp_extract(vote_count, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS vote_count,
    if(regexp_full_match(popularity, '[-+.eE\d ]+') AND isfinite(try_cast(popularity AS DOUBLE)),
        popularity, NULL)::DOUBLE AS popularity,
    if(regexp_full_match(revenue, '[-+.eE\d ]+') AND isfinite(try_cast(revenue AS DOUBLE)),
        revenue, NULL)::DOUBLE AS revenue,
    if(regexp_full_match(runtime, '[-+.eE\d ]+') AND isfinite(try_cast(runtime AS DOUBLE)),
        runtime, NULL)::DOUBLE AS runtime,
    if(regexp_full_match(vote_average, '[-+.eE\d ]+') AND isfinite(try_cast(vote_average AS DOUBLE)),
        vote_average, NULL)::DOUBLE AS vote_average,
    try_cast(if(trim(release_date) >= '0001', regexp_extract(release_date, '^ *(\d{4}-\d\d-\d\d) *$', 1), NULL) AS DATE)
        AS release_date
)
FROM (SELECT * FROM film_catalog UNION ALL BY NAME SELECT * FROM catalog_updates)
