SELECT
    station_id,
    min(slot) AS first_slot,
    max(slot) AS last_slot,
    date_diff('minute', first_slot, last_slot) AS minutes,
    count(*) AS readings,
    last_reported
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY station_id ORDER BY slot)
        - row_number() OVER (PARTITION BY station_id, last_reported ORDER BY slot) AS stretch
    FROM readings
    WHERE last_reported IS NOT NULL
)
GROUP BY station_id, last_reported, stretch
HAVING minutes >= 60
