SELECT feed_kind, capture_id, feed_id, captured_at, date, hour, minute
FROM (SELECT *, unnest(range(copies)) FROM judged_documents)
