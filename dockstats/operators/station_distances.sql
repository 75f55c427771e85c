-- Brute force, to check the searches against: every pair, a station with itself included.
SELECT
    a.station_id AS a,
    b.station_id AS b,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))) AS distance_m
FROM located_stations AS a, located_stations AS b
