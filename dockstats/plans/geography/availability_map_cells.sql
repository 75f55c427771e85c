SELECT
    floor(lat * 100)::INTEGER AS cell_y,
    floor(lon * 100)::INTEGER AS cell_x,
    hour,
    count(DISTINCT station_id) AS stations,
    count(*) AS snapshots,
    avg(bikes) AS mean_bikes,
    avg((bikes = 0)::INTEGER) AS empty_share,
    avg((docks = 0)::INTEGER) AS full_share
FROM observations
JOIN located_stations USING (station_id)
WHERE usable
GROUP BY ALL
