WITH RECURSIVE morning AS (
    FROM readings WHERE hour = 6 AND minute = 0 AND bikes >= 0 AND docks >= 0 AND bikes + docks >= 2
),
candidates AS (
    SELECT
        d.date, a, b, distance_m,
        least(abs(d.bikes - d.docks), abs(r.bikes - r.docks)) // 2 AS bikes_to_move,
        row_number() OVER (PARTITION BY d.date ORDER BY round(distance_m, 3), a, b) AS place
    FROM station_distances
    JOIN morning AS d ON d.station_id = a AND 4 * d.bikes >= 3 * (d.bikes + d.docks)
    JOIN morning AS r ON r.station_id = b AND 4 * r.bikes <= r.bikes + r.docks AND r.date = d.date
    WHERE distance_m <= 2000
),
taken(date, place, paired) AS (
    SELECT DISTINCT date, 0::BIGINT, []::INTEGER[] FROM candidates
    UNION ALL
    SELECT date, min(c.place), paired || arg_min([a, b], c.place)
    FROM taken
    JOIN candidates AS c USING (date)
    WHERE NOT list_has_any(paired, [a, b])
    GROUP BY date, paired
)
SELECT date, a AS donor_id, b AS receiver_id, distance_m, bikes_to_move
FROM candidates
JOIN taken USING (date, place)
