WITH seen AS (SELECT DISTINCT station_id, slot FROM readings),
grid AS (
    SELECT
        station_id,
        unnest(range(min(slot)::DATE::TIMESTAMP, max(slot)::DATE + INTERVAL 1 DAY, INTERVAL 10 MINUTE))
            AS slot
    FROM seen
    GROUP BY station_id
),
marked AS (
    SELECT
        station_id,
        slot,
        slot::DATE AS date,
        seen.slot IS NOT NULL AS is_seen,
        count(seen.slot) OVER (PARTITION BY station_id, date_trunc('hour', slot)) AS in_hour,
        max(seen.slot) OVER (PARTITION BY station_id, slot::DATE ORDER BY slot) AS last_seen
    FROM grid
    LEFT JOIN seen USING (station_id, slot)
)
SELECT
    station_id,
    date,
    count(*) FILTER (is_seen)::INTEGER AS slots_seen,
    count(*) FILTER (is_seen) / 144 AS coverage,
    count(DISTINCT hour(slot)) FILTER (in_hour > 0)::INTEGER AS hours_seen,
    count(DISTINCT hour(slot)) FILTER (in_hour = 6)::INTEGER AS complete_hours,
    max(date_diff('minute', coalesce(last_seen, date - INTERVAL 10 MINUTE), slot) // 10)::INTEGER
        AS longest_gap
FROM marked
GROUP BY ALL
