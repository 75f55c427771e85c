WITH compared AS (
    SELECT
        station_id,
        date,
        lag(capacity) OVER by_day AS capacity_before,
        capacity AS capacity_after,
        is_charging_station AND NOT lag(is_charging_station) OVER by_day AS electrified
    FROM daily_stations
    WINDOW by_day AS (PARTITION BY station_id ORDER BY date)
),
works AS (
    SELECT *, 'enlarged' AS work FROM compared WHERE capacity_after > capacity_before
    UNION ALL
    SELECT *, 'reduced' FROM compared WHERE capacity_after < capacity_before
    UNION ALL
    SELECT *, 'electrified' FROM compared WHERE electrified
)
SELECT
    w.station_id,
    w.date,
    w.work,
    capacity_before,
    capacity_after,
    count(*) FILTER (o.date < w.date) AS snapshots_before,
    avg((kind IS NOT NULL)::INTEGER) FILTER (o.date < w.date) AS stockout_share_before,
    avg(ebikes) FILTER (o.date < w.date) AS ebikes_before,
    count(*) FILTER (o.date >= w.date) AS snapshots_after,
    avg((kind IS NOT NULL)::INTEGER) FILTER (o.date >= w.date) AS stockout_share_after,
    avg(ebikes) FILTER (o.date >= w.date) AS ebikes_after
FROM works AS w
LEFT JOIN observations AS o
    ON o.station_id = w.station_id AND usable AND o.date - w.date BETWEEN -7 AND 6
GROUP BY ALL
