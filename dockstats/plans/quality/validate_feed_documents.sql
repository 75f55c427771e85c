SELECT feed_kind, capture_id, feed_id, copies, verdict, len(stations)::INTEGER AS entries
FROM judged_documents
