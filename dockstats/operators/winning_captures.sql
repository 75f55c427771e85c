SELECT feed_kind, capture_id
FROM judged_documents
WHERE verdict = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY feed_kind, feed_id, snapshot_key ORDER BY captured_at DESC, capture_id DESC
) = 1
