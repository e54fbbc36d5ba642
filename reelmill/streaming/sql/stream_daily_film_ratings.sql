SELECT movie_id, rated_at::DATE AS rating_day, count(*) AS rating_count, avg(rating) AS mean_rating
FROM timed_feed
WHERE NOT is_late
GROUP BY movie_id, rating_day
