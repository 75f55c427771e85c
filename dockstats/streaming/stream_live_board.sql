SELECT
    station_id, captured_at, bikes, ebikes, docks,
    CASE
        WHEN bikes IS NULL OR docks IS NULL OR bikes < 0 OR docks < 0 THEN 'unknown'
        WHEN bikes = 0 AND docks = 0 THEN 'outage'
        WHEN bikes = 0 THEN 'empty'
        WHEN docks = 0 THEN 'full'
        ELSE 'ok'
    END AS state,
    max(captured_at) FILTER (bikes > 0) OVER (PARTITION BY station_id) AS last_bike_at
FROM observations
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY captured_at DESC, capture_id DESC, entry_no DESC
) = 1
