WITH errors AS (
    SELECT station_id, avg_bikes_available - clean_bikes AS off_by
    FROM station_hours
    LEFT JOIN (
        SELECT station_id, date, hour, avg(bikes) AS clean_bikes
        FROM readings
        WHERE usable
        GROUP BY ALL
    ) USING (station_id, date, hour)
    WHERE station_id IS NOT NULL AND avg_bikes_available IS NOT NULL
)
SELECT
    station_id,
    count(*) AS hours,
    count(*) FILTER (off_by IS NULL) AS unfounded_hours,
    count(*) FILTER (round(abs(off_by), 9) >= 1) AS distorted_hours,
    avg(off_by) AS mean_bias,
    max(abs(off_by)) AS worst_error
FROM errors
GROUP BY station_id
