WITH stored AS (
    SELECT 'status' AS feed_kind, feed_id, snapshot_key, date, arrived_at FROM raw_status
    UNION ALL
    SELECT 'info', feed_id, snapshot_key, date, arrived_at FROM raw_info
), marked AS (
    SELECT
        *,
        max(arrived_at) OVER (PARTITION BY feed_kind, feed_id, snapshot_key)
            <= TIMESTAMP '2023-04-01 12:00:00' AS expired
    FROM stored
)
SELECT
    feed_kind,
    feed_id,
    date::DATE AS date,
    count(*) FILTER (expired) AS rows_expired,
    count(*) FILTER (NOT expired) AS rows_kept,
    count(DISTINCT snapshot_key) FILTER (expired) AS snapshots_expired,
    count(DISTINCT snapshot_key) FILTER (NOT expired) AS snapshots_kept,
    CASE WHEN NOT bool_or(expired) THEN 'intact' WHEN bool_and(expired) THEN 'gone'
        ELSE 'partial' END AS state
FROM marked
GROUP BY ALL
