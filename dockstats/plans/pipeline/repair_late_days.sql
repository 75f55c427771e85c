SELECT
    station_id,
    date_trunc('hour', slot) AS period_start,
    count(*) FILTER (NOT missed_nightly_run) AS rows_before,
    avg(bikes) FILTER (NOT missed_nightly_run) AS avg_bikes_before,
    count(*) AS rows_after,
    avg(bikes) AS avg_bikes_after
FROM observations
GROUP BY ALL
HAVING bool_or(missed_nightly_run)
