WITH episodes AS (
    SELECT station_id, min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTE AS ended_at, kind
    FROM (
        SELECT
            *,
            slot - to_minutes(10 * row_number() OVER (PARTITION BY station_id, kind ORDER BY slot))
                AS episode
        FROM readings
        WHERE kind IS NOT NULL
    )
    GROUP BY station_id, kind, episode
)
SELECT
    e.*,
    date_diff('minute', started_at, ended_at) AS minutes,
    coalesce(if(e.kind = 'empty', r.bikes, r.docks) > 0, false) AS recovered
FROM episodes AS e
LEFT JOIN readings AS r ON r.station_id = e.station_id AND r.slot = e.ended_at
