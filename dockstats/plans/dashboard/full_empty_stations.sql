SELECT
    station_id,
    count(*) AS snapshots,
    count(*) FILTER (bikes = 0) AS empty_snapshots,
    count(*) FILTER (docks = 0) AS full_snapshots,
    empty_snapshots / snapshots AS empty_share,
    full_snapshots / snapshots AS full_share
FROM observations
WHERE station_id IS NOT NULL AND usable
GROUP BY station_id
HAVING 10 * greatest(empty_snapshots, full_snapshots) >= snapshots
