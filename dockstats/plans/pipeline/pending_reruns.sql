SELECT
    date,
    coalesce(any_value(requests), 0) AS requests,
    any_value(last_run_at) AS last_run_at,
    count(arrived_at) AS raw_rows,
    count(arrived_at) FILTER (last_run_at IS NULL OR arrived_at > last_run_at) AS missed_rows,
    max(arrived_at) AS last_arrival,
    CASE
        WHEN raw_rows = 0 THEN 'no_data'
        WHEN count(last_run_at) = 0 THEN 'never_run'
        WHEN missed_rows > 0 THEN 'stale'
        ELSE 'current'
    END AS state
FROM observations
FULL JOIN requested_days USING (date)
GROUP BY date
