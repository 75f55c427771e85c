WITH recoveries AS (
    SELECT kind, hour(started_at)::INTEGER AS hour, minutes, count(*) AS recoveries
    FROM stockout_episodes
    WHERE recovered
    GROUP BY ALL
),
risks AS (
    SELECT r.kind, r.hour, r.minutes, r.recoveries + count(e.minutes) AS at_risk, r.recoveries
    FROM recoveries AS r
    LEFT JOIN stockout_episodes AS e
        ON e.kind = r.kind AND hour(e.started_at) = r.hour AND e.minutes > r.minutes
    GROUP BY r.kind, r.hour, r.minutes, r.recoveries
)
SELECT
    *,
    product(1 - recoveries / at_risk) OVER (PARTITION BY kind, hour ORDER BY minutes) AS still_out
FROM risks
