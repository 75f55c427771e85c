SELECT
    feed_id,
    time_bucket(INTERVAL 30 MINUTE, slot) - to_minutes(back) AS span_start,
    count(*) AS snapshots,
    avg(bikes) AS mean_bikes,
    avg(ebikes) AS mean_ebikes,
    count(*) FILTER (kind = 'empty') AS empty_snapshots,
    count(*) FILTER (kind = 'full') AS full_snapshots
FROM (SELECT *, unnest([0, 30]) AS back FROM (SELECT DISTINCT * FROM on_time_observations))
GROUP BY ALL
