SELECT
    e.* EXCLUDE (capture_id, feed_id, captured_at, entry_no),
    d.date, d.feed_id, d.capture_id, e.entry_no, d.captured_at, d.arrived_at, d.snapshot_key
FROM scan_info_feed AS e
JOIN judged_documents AS d ON d.feed_kind = 'info' AND d.capture_id = e.capture_id
