WITH centred AS (
    SELECT *, median(avg_bikes_available) OVER peers AS usual_bikes, count(*) OVER peers AS n
    FROM station_hours
    WHERE station_id IS NOT NULL AND avg_bikes_available IS NOT NULL
    WINDOW peers AS (PARTITION BY station_id, weekend, hour)
)
SELECT
    station_id,
    period_start,
    avg_bikes_available,
    usual_bikes,
    1.4826 * greatest(1, median(abs(avg_bikes_available - usual_bikes)) OVER peers) AS spread,
    (avg_bikes_available - usual_bikes) / spread AS score
FROM centred
WINDOW peers AS (PARTITION BY station_id, weekend, hour)
QUALIFY n >= 5 AND abs(score) > 3
