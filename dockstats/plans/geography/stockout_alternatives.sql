WITH links AS (FROM station_distances WHERE a != b AND distance_m <= 500),
walks AS (
    SELECT a AS station_id, slot, min(distance_m) AS walk_m
    FROM links
    JOIN readings ON station_id = b
    WHERE bikes > 0 AND is_renting
    GROUP BY a, slot
)
SELECT
    station_id,
    (SELECT count(*) FROM links WHERE a = station_id) AS neighbours,
    count(*) AS empty_readings,
    count(walk_m) AS covered_readings,
    avg(walk_m) AS mean_walk_m
FROM readings
LEFT JOIN walks USING (station_id, slot)
WHERE kind = 'empty' AND station_id IN (SELECT station_id FROM located_stations)
GROUP BY station_id
