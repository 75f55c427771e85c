SELECT *
FROM flatten_status
WHERE capture_id IN (SELECT capture_id FROM winning_captures WHERE feed_kind = 'status')
