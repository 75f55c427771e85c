SELECT
    capture_id,
    feed_id,
    captured_at,
    time_bucket(INTERVAL 10 MINUTE, captured_at + INTERVAL 5 MINUTE) AS slot
FROM status_feed
