WITH totals AS (
    SELECT
        feed_id,
        captured_at::DATE AS date,
        type_id AS vehicle_type_id,
        count(*) AS entries,
        coalesce(sum(n), 0)::BIGINT AS vehicles
    FROM last_vehicles
    JOIN (SELECT DISTINCT capture_id, feed_id, captured_at FROM status_feed) USING (capture_id)
    WHERE type_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    vehicles / nullif(sum(vehicles) OVER (PARTITION BY feed_id, date), 0) AS share,
    vehicle_type_id IN ('ICONIC', 'BOOST', 'EFIT') AS is_known
FROM totals
