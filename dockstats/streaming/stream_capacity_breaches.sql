SELECT DISTINCT
    s.capture_id,
    s.entry_no,
    i.capture_id AS info_capture_id,
    i.entry_no AS info_entry_no,
    station_id,
    s.captured_at,
    bikes + docks + disabled AS reported_total,
    capacity
FROM observations AS s
JOIN typed_info AS i USING (station_id)
WHERE s.arrived_at <= s.captured_at + INTERVAL 24 HOUR
    AND i.arrived_at <= i.captured_at + INTERVAL 24 HOUR
    AND i.captured_at <= s.captured_at AND s.captured_at < i.captured_at + INTERVAL 24 HOUR
    AND capacity > 0 AND capacity < reported_total
