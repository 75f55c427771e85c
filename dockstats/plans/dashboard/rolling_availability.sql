WITH hours AS (
    SELECT station_id, period_start, avg_bikes_available AS bikes, avg_ebikes_available AS ebikes
    FROM station_hours
    WHERE station_id IS NOT NULL
),
shifted AS (
    SELECT station_id, period_start + INTERVAL 168 HOUR AS period_start, bikes AS bikes_week_ago
    FROM hours
)
SELECT
    station_id,
    period_start,
    bikes AS avg_bikes_available,
    count(bikes) OVER past_day AS hours_24h,
    avg(bikes) OVER past_day AS bikes_24h,
    avg(ebikes) OVER past_day AS ebikes_24h,
    avg(bikes) OVER past_week AS bikes_7d,
    bikes_week_ago
FROM hours
LEFT JOIN shifted USING (station_id, period_start)
WINDOW
    past_day AS (PARTITION BY station_id ORDER BY period_start RANGE INTERVAL 23 HOUR PRECEDING),
    past_week AS (PARTITION BY station_id ORDER BY period_start RANGE INTERVAL 167 HOUR PRECEDING)
