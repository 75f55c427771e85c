SELECT * EXCLUDE (feed_id, capture_id, entry_no, captured_at, arrived_at, snapshot_key)
FROM typed_info
WHERE starts_with(snapshot_key, '20230403')
