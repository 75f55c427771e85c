SELECT feed_id, snapshot_key, capture_id, captured_at, len(stations) AS entries
FROM judged_documents
JOIN winning_captures USING (feed_kind, capture_id)
WHERE feed_kind = 'info'
