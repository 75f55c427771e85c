WITH hours AS (
    SELECT station_id, period_start, avg_bikes_available AS bikes
    FROM station_hours
    WHERE avg_bikes_available IS NOT NULL
)
SELECT
    a AS station_a,
    b AS station_b,
    distance_m,
    count(*) AS shared_hours,
    CASE WHEN count(DISTINCT x.bikes) > 1 AND count(DISTINCT y.bikes) > 1
        THEN corr(x.bikes, y.bikes) END AS correlation
FROM station_distances
JOIN hours AS x ON x.station_id = a
JOIN hours AS y ON y.station_id = b AND y.period_start = x.period_start
WHERE a < b AND distance_m <= 500
GROUP BY ALL
HAVING count(*) >= 24
