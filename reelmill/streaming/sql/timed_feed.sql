-- The valid feed rows with their UTC time of rating.
SELECT *, make_timestamp(1000000 * epoch_seconds) AS rated_at, epoch(arrived_at) - epoch_seconds > 86400 AS is_late
FROM valid_feed
