WITH RECURSIVE links AS (FROM station_distances WHERE distance_m <= 500),
paths(station_id, hops, path_m) AS (
    SELECT station_id, 0, 0::DOUBLE FROM located_stations WHERE is_charging_station
    UNION ALL
    SELECT b, hops + 1, min(path_m + distance_m)
    FROM paths
    JOIN links ON a = station_id
    WHERE hops < (SELECT count(*) FROM located_stations)
    GROUP BY ALL
)
SELECT station_id, min(hops) AS hops, min(path_m) AS path_m
FROM located_stations
LEFT JOIN paths USING (station_id)
GROUP BY station_id
