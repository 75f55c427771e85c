WITH remaining AS (
    SELECT DISTINCT station_id, kind, slot FROM on_time_observations WHERE station_id IS NOT NULL
)
SELECT station_id, kind, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS slots
FROM (
    SELECT
        *,
        slot - to_minutes(10 * row_number() OVER (PARTITION BY station_id, kind ORDER BY slot))
            AS spell
    FROM remaining
    WHERE kind IS NOT NULL
)
GROUP BY station_id, kind, spell
HAVING count(*) >= 3 AND max(slot) + INTERVAL 120 MINUTE <= (SELECT max(slot) FROM remaining)
