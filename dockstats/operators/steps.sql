SELECT
    later.*,
    earlier.bikes AS bikes_before,
    earlier.docks AS docks_before,
    later.bikes - earlier.bikes AS change,
    coalesce(earlier.is_renting, true) AND coalesce(later.is_renting, true) AS was_renting
FROM readings AS earlier
JOIN readings AS later
    ON later.station_id = earlier.station_id AND later.slot = earlier.slot + INTERVAL 10 MINUTE
WHERE earlier.bikes >= 0 AND later.bikes >= 0
