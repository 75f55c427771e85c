WITH slots AS (SELECT DISTINCT feed_id, slot FROM observations),
gaps AS (
    SELECT
        feed_id,
        slot + INTERVAL 10 MINUTE AS gap_start,
        lead(slot) OVER (PARTITION BY feed_id ORDER BY slot) AS gap_end
    FROM slots
    QUALIFY gap_end > gap_start
)
SELECT
    *,
    date_diff('minute', gap_start, gap_end) // 10 AS missed_slots,
    NOT EXISTS (
        FROM (SELECT DISTINCT slot FROM slots) WHERE slot >= gap_start AND slot < gap_end
    ) AS all_feeds_down
FROM gaps
