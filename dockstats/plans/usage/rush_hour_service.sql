WITH counts AS (
    SELECT
        feed_id, date, if(hour < 12, 'morning', 'evening') AS rush, station_id,
        count(*) AS readings,
        count(*) FILTER ((bikes = 0) != (docks = 0)) AS failed_readings
    FROM readings
    WHERE usable AND isodow(date) <= 5 AND hour IN (7, 8, 9, 16, 17, 18)
    GROUP BY ALL
)
SELECT
    feed_id, date, rush,
    row_number() OVER (
        PARTITION BY feed_id, date, rush ORDER BY failed_readings DESC, station_id
    )::INTEGER AS rank,
    station_id, readings, failed_readings,
    failed_readings / readings AS failed_share
FROM counts
WHERE failed_readings > 0
QUALIFY rank <= 3
