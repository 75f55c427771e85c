SELECT capture_id, entry_no, vehicle ->> 'vehicle_type_id' AS type_id, (vehicle ->> 'count')::BIGINT AS n
FROM (
    SELECT
        capture_id,
        entry_no,
        unnest(json_extract(entry, '$.vehicle_types_available[*]')) AS vehicle,
        generate_subscripts(json_extract(entry, '$.vehicle_types_available[*]'), 1) AS place
    FROM accepted_entries
    WHERE feed_kind = 'status'
)
QUALIFY row_number() OVER (PARTITION BY capture_id, entry_no, type_id ORDER BY place DESC) = 1
