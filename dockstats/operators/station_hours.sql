SELECT
    station_id,
    date,
    hour,
    date_trunc('hour', slot) AS period_start,
    strftime(date, '%a') AS week_day,
    isodow(date) > 5 AS weekend,
    count(*) AS snapshots,
    avg(bikes) AS avg_bikes_available,
    avg(ebikes) AS avg_ebikes_available,
    avg(docks) AS avg_docks_available,
    avg(disabled) AS avg_docks_disabled,
    avg(bikes) / nullif(avg(bikes) + avg(docks), 0) AS avg_availability_ratio
FROM observations
GROUP BY ALL
