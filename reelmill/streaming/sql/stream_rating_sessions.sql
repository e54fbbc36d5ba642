WITH gaps AS (
    SELECT *, epoch_seconds - lag(epoch_seconds) OVER (PARTITION BY user_id ORDER BY epoch_seconds) AS gap
    FROM timed_feed
    WHERE NOT is_late
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY epoch_seconds) AS session_no FROM gaps
)
SELECT
    user_id,
    min(epoch_seconds) AS first_epoch,
    max(epoch_seconds) AS last_epoch,
    count(*) AS rating_count,
    avg(rating) AS mean_rating
FROM numbered
GROUP BY user_id, session_no
