WITH compared AS (
    SELECT
        station_id,
        date,
        r.slot,
        unnest([
            if(d.capture_id IS NULL, 'no_info', NULL),
            if(r.slot IS NULL, 'no_status', NULL),
            if(bikes + docks + disabled > capacity, 'over_capacity', NULL),
            if(r.is_charging_station != d.is_charging_station, 'charging_differs', NULL)
        ]) AS issue
    FROM readings AS r
    FULL JOIN daily_stations AS d USING (station_id, date)
)
SELECT station_id, date, issue, count(slot) AS readings
FROM compared
WHERE issue IS NOT NULL
GROUP BY ALL
