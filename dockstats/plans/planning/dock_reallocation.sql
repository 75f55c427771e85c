WITH measured AS (
    SELECT
        s.feed_id,
        station_id,
        capacity,
        count(*) AS snapshots,
        count(*) FILTER (kind = 'full') AS full_snapshots,
        min(docks) AS always_free
    FROM observations
    JOIN current_stations AS s USING (station_id)
    WHERE usable AND capacity > 0
    GROUP BY ALL
),
needs AS (
    SELECT
        feed_id,
        station_id,
        capacity,
        if(full_snapshots * 20 >= snapshots, 'receiver', 'donor') AS role,
        if(
            role = 'receiver',
            (capacity * full_snapshots + snapshots - 1) // snapshots,
            least(always_free, capacity) - 2
        ) AS docks
    FROM measured
),
-- Brute force: the n-th spare dock of a network goes to its n-th wanted place.
single_docks AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, role ORDER BY docks DESC, station_id) AS n
    FROM (SELECT *, unnest(range(docks)) FROM needs WHERE docks > 0)
),
moves AS (
    SELECT d.feed_id, d.station_id, d.capacity, d.role, d.docks, count(other.n) AS docks_moved
    FROM single_docks AS d
    LEFT JOIN single_docks AS other
        ON other.feed_id = d.feed_id AND other.n = d.n AND other.role != d.role
    GROUP BY ALL
)
SELECT *, capacity + if(role = 'donor', -docks_moved, docks_moved) AS new_capacity
FROM moves
