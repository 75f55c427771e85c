WITH RECURSIVE links AS (FROM station_distances WHERE distance_m <= 500),
reach(origin, member) AS (
    SELECT a, b FROM links
    UNION
    SELECT origin, b FROM reach JOIN links ON a = member
)
SELECT
    origin AS station_id,
    (SELECT count(*) - 1 FROM links WHERE a = origin) AS links,
    min(member) AS group_id,
    count(*) AS group_stations,
    coalesce(sum(capacity), 0)::BIGINT AS group_capacity,
    count(*) FILTER (is_charging_station) AS group_chargers
FROM reach
JOIN located_stations ON station_id = member
GROUP BY origin
