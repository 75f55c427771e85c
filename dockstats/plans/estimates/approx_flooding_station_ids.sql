SELECT
    date,
    station_id,
    sum(count(*)) OVER (PARTITION BY date)::BIGINT AS day_rows,
    count(*) AS estimated_rows
FROM observations
WHERE station_id IS NOT NULL
GROUP BY date, station_id
QUALIFY 20 * estimated_rows >= day_rows
