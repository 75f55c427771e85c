SELECT
    station_id,
    slot AS last_seen,
    lead(slot) OVER (PARTITION BY station_id ORDER BY slot) AS back_at,
    date_diff('minute', slot, back_at) AS silent_minutes
FROM (SELECT DISTINCT station_id, slot FROM on_time_observations WHERE station_id IS NOT NULL)
QUALIFY silent_minutes > 60 OR back_at IS NULL AND slot + INTERVAL 120 MINUTE < max(slot) OVER ()
