SELECT DISTINCT user_id, movie_id, rating, epoch_seconds, rated_at FROM timed_feed
