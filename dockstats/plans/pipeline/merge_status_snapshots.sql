WITH kept AS (
    SELECT feed_id, snapshot_key, max(captured_at) AS taken, count(*) AS n, sum(bikes) AS bikes
    FROM observations
    GROUP BY ALL
),
offered AS (
    SELECT
        d.feed_id, d.snapshot_key, d.captured_at AS taken,
        count(e.entry_no) AS n, sum(e.num_bikes_available) AS bikes
    FROM judged_documents AS d
    JOIN winning_captures USING (feed_kind, capture_id)
    LEFT JOIN scan_status_feed AS e USING (capture_id)
    WHERE feed_kind = 'status'
    GROUP BY ALL
)
SELECT
    feed_id,
    snapshot_key,
    CASE WHEN k.n IS NULL THEN 'inserted' WHEN o.taken > k.taken THEN 'replaced' ELSE 'kept' END
        AS action,
    if(action = 'kept', k.taken, o.taken) AS captured_at,
    if(action = 'kept', k.n, o.n) AS row_count,
    coalesce(if(action = 'kept', k.bikes, o.bikes), 0)::BIGINT AS bikes_total
FROM kept AS k
FULL JOIN offered AS o USING (feed_id, snapshot_key)
