WITH flagged AS (
    SELECT station_id, slot, is_installed AND is_renting AND is_returning AS up FROM readings
),
lengths AS (
    SELECT station_id, date_diff('minute', min(slot), max(slot)) + 10 AS length
    FROM (
        SELECT *, count(*) FILTER (up) OVER (PARTITION BY station_id ORDER BY slot) AS ups_before
        FROM flagged
    )
    WHERE NOT up
    GROUP BY station_id, ups_before
),
counts AS (
    SELECT
        station_id,
        count(*) FILTER (up) AS up_readings,
        count(*) FILTER (NOT up) AS down_readings,
        avg(up::INTEGER) AS uptime
    FROM flagged
    GROUP BY ALL
)
SELECT
    counts.*,
    count(length) AS outages,
    avg(length) AS mean_outage_minutes,
    max(length) AS longest_outage_minutes
FROM counts
LEFT JOIN lengths USING (station_id)
GROUP BY ALL
