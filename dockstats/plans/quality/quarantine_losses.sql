SELECT
    feed_kind,
    feed_id,
    snapshot_key,
    count(*) AS rejected_captures,
    max(captured_at) AS last_captured_at,
    last(verdict ORDER BY captured_at, capture_id) AS last_verdict
FROM judged_documents
GROUP BY ALL
HAVING NOT bool_or(verdict = 'ok')
