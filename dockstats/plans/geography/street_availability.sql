WITH members AS (
    SELECT DISTINCT feed_id, lower(trim(piece, ' ')) AS street, station_id, capacity
    FROM (SELECT *, unnest([street_1, street_2]) AS piece FROM current_stations)
    WHERE street != ''
),
sizes AS (
    SELECT feed_id, street, count(*) AS stations, sum(capacity)::BIGINT AS capacity
    FROM members
    GROUP BY ALL
)
SELECT sizes.*, count(slot) AS snapshots, avg(bikes) AS mean_bikes, avg(ebikes) AS mean_ebikes
FROM sizes
JOIN members USING (feed_id, street)
LEFT JOIN observations USING (station_id)
GROUP BY ALL
