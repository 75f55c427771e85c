SELECT
    station_id,
    first(b ORDER BY round(distance_m, 3), b) AS charger_id,
    first(distance_m ORDER BY round(distance_m, 3), b) AS distance_m,
    count(*) FILTER (distance_m <= 1000) AS chargers_within_1km
FROM located_stations
LEFT JOIN (
    FROM station_distances
    WHERE b IN (SELECT station_id FROM located_stations WHERE is_charging_station)
) ON a = station_id
WHERE is_charging_station IS NOT TRUE
GROUP BY station_id
