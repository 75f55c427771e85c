SELECT
    station_id,
    date_trunc('hour', slot) AS period_start,
    count(*) AS steps,
    coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS pickups,
    coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS returns,
    sum(change)::BIGINT AS net_flow
FROM steps
WHERE was_renting
GROUP BY ALL
