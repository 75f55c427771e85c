SELECT
    period_start,
    count(station_id) AS stations,
    sum(avg_bikes_available) AS bikes,
    sum(avg_ebikes_available) AS ebikes,
    sum(avg_docks_available) AS docks,
    sum(avg_docks_disabled) AS docks_disabled,
    bikes / nullif(bikes + docks, 0) AS availability_ratio
FROM station_hours
GROUP BY period_start
