SELECT
    station_id,
    slot + to_minutes(age) AS slot,
    bikes,
    ebikes,
    docks,
    age > 0 AS is_filled,
    age::INTEGER AS age_minutes
FROM (
    SELECT *, unnest(range(0, if(gap <= 60, gap, 10), 10)) AS age
    FROM (
        SELECT
            *,
            date_diff('minute', slot, lead(slot) OVER (PARTITION BY station_id ORDER BY slot)) AS gap
        FROM readings
    )
)
