SELECT *
FROM typed_info
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY captured_at DESC, capture_id DESC, entry_no DESC
) = 1
