WITH measured AS (
    SELECT station_id, s.feed_id, avg((bikes = 0)::INTEGER) AS empty_share
    FROM observations
    JOIN located_stations AS s USING (station_id)
    WHERE usable
    GROUP BY ALL
),
networks AS (
    SELECT
        feed_id,
        count(*) AS n,
        avg(empty_share) AS network_share,
        CASE WHEN count(DISTINCT empty_share) > 1 THEN stddev_pop(empty_share) END AS spread
    FROM measured
    GROUP BY feed_id
),
surroundings AS (
    SELECT here.*, count(*) AS w, sum(there.empty_share) AS total
    FROM station_distances
    JOIN measured AS here ON here.station_id = a
    JOIN measured AS there ON there.station_id = b
    WHERE distance_m <= 500 AND here.feed_id = there.feed_id
    GROUP BY ALL
)
SELECT
    station_id,
    feed_id,
    empty_share,
    w AS nearby_stations,
    total / w AS nearby_share,
    network_share,
    CASE WHEN w < n
        THEN (total - network_share * w) / (spread * sqrt((n * w - w * w) / (n - 1))) END AS z_score
FROM surroundings
JOIN networks USING (feed_id)
