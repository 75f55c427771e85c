WITH RECURSIVE moves AS (
    SELECT
        station_id, bikes_before AS level, bikes AS next_level,
        sum(count(*)) OVER (PARTITION BY station_id, bikes_before)::BIGINT AS n,
        count(*) / n AS chance
    FROM steps
    WHERE bikes_before > 0
    GROUP BY station_id, bikes_before, bikes
),
spread(station_id, origin, origin_steps, turn, level, mass) AS (
    SELECT DISTINCT station_id, level, n, 0, level, 1::DOUBLE FROM moves
    UNION ALL
    SELECT station_id, origin, origin_steps, turn + 1, next_level, sum(mass * chance)
    FROM spread
    JOIN moves USING (station_id, level)
    WHERE turn < 18
    GROUP BY ALL
)
SELECT
    station_id,
    origin AS bikes,
    origin_steps AS steps,
    coalesce(sum(mass) FILTER (level = 0 AND turn <= 6), 0) AS empty_within_1h,
    coalesce(sum(mass) FILTER (level = 0), 0) AS empty_within_3h
FROM spread
GROUP BY ALL
