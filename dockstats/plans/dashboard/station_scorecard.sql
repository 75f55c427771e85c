WITH figures AS (
    SELECT
        station_id,
        count(*) AS n,
        avg(ebikes) FILTER (date < DATE '2023-04-03') AS ebikes_before,
        avg(ebikes) FILTER (date >= DATE '2023-04-03') AS ebikes_after,
        avg((bikes = 0)::INTEGER) FILTER (usable) AS empty_share,
        avg((docks = 0)::INTEGER) FILTER (usable) AS full_share
    FROM readings
    GROUP BY ALL
),
changes AS (SELECT station_id, avg(abs(change)) AS mean_change FROM steps GROUP BY ALL)
SELECT
    station_id, name, capacity, coalesce(n, 0) AS readings,
    ebikes_before, ebikes_after, empty_share, full_share,
    CASE WHEN capacity > 0 THEN mean_change / capacity END AS turnover
FROM figures
LEFT JOIN changes USING (station_id)
FULL JOIN current_stations USING (station_id)
