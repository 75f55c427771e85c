SELECT feed_kind, capture_id, feed_id, captured_at, key_override, snapshot_key
FROM (SELECT *, unnest(range(copies)) FROM judged_documents)
