WITH balances AS (
    SELECT *, sum(change) OVER (PARTITION BY station_id, date ORDER BY slot)::BIGINT AS balance
    FROM steps
    WHERE abs(change) < 5
),
idle AS (SELECT station_id, date, min(bikes) AS idle_bikes FROM readings WHERE bikes >= 0 GROUP BY ALL)
SELECT
    station_id,
    date,
    count(*) AS steps,
    -least(0, min(balance)) AS bikes_needed,
    greatest(0, max(balance)) AS docks_needed,
    arg_max(balance, slot) AS net_change,
    idle_bikes
FROM balances
JOIN idle USING (station_id, date)
GROUP BY ALL
