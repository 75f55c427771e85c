SELECT entries.*
FROM flatten_status AS entries
JOIN status_feed AS deliveries USING (capture_id)
