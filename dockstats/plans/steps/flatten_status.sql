SELECT
    e.* EXCLUDE (capture_id, feed_id, captured_at, entry_no, vehicle_types_available),
    CASE WHEN iconic.type_id IS NULL THEN 0 ELSE iconic.n END AS iconic_count,
    CASE WHEN boost.type_id IS NULL THEN 0 ELSE boost.n END AS boost_count,
    CASE WHEN efit.type_id IS NULL THEN 0 ELSE efit.n END AS efit_count,
    d.date, d.hour, d.minute,
    d.feed_id, d.capture_id, e.entry_no, d.captured_at, d.arrived_at, d.snapshot_key
FROM scan_status_feed AS e
LEFT JOIN (FROM last_vehicles WHERE type_id = 'ICONIC') AS iconic USING (capture_id, entry_no)
LEFT JOIN (FROM last_vehicles WHERE type_id = 'BOOST') AS boost USING (capture_id, entry_no)
LEFT JOIN (FROM last_vehicles WHERE type_id = 'EFIT') AS efit USING (capture_id, entry_no)
JOIN judged_documents AS d ON d.feed_kind = 'status' AND d.capture_id = e.capture_id
