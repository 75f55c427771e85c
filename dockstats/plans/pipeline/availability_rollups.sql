SELECT
    station_id,
    time_period,
    date_trunc(unit, slot)::TIMESTAMP AS period_start,
    count(*) AS snapshots,
    avg(bikes) AS avg_bikes_available,
    avg(ebikes) AS avg_ebikes_available,
    avg(docks) AS avg_docks_available,
    avg(disabled) AS avg_docks_disabled,
    avg(bikes) / nullif(avg(bikes) + avg(docks), 0) AS avg_availability_ratio
FROM (
    SELECT
        *,
        unnest(['daily', 'weekly', 'monthly']) AS time_period,
        unnest(['day', 'week', 'month']) AS unit
    FROM observations
)
GROUP BY ALL
