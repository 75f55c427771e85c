SELECT * EXCLUDE (feed_id, capture_id, entry_no, captured_at, arrived_at, snapshot_key)
FROM current_stations
