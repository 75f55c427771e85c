WITH RECURSIVE reach AS (
    SELECT x.feed_id, a, x.is_charging_station, list(b) AS served
    FROM station_distances
    JOIN located_stations AS x ON x.station_id = a
    JOIN located_stations AS y ON y.station_id = b AND y.feed_id = x.feed_id
    WHERE distance_m <= 500
    GROUP BY ALL
),
picks(feed_id, pick_no, station_id, newly_covered, uncovered) AS (
    SELECT feed_id, 0, NULL::INTEGER, 0::BIGINT, list(a)
    FROM reach
    WHERE a NOT IN (SELECT unnest(served) FROM reach WHERE is_charging_station)
    GROUP BY feed_id
    UNION ALL
    SELECT
        feed_id, pick_no + 1, a,
        len(list_intersect(uncovered, served)) AS gain,
        [id FOR id IN uncovered IF NOT list_contains(served, id)]
    FROM picks
    JOIN reach USING (feed_id)
    WHERE pick_no < 5 AND len(uncovered) > 0
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY gain DESC, a) = 1
)
SELECT feed_id, pick_no, station_id, newly_covered, len(uncovered) AS still_uncovered
FROM picks
WHERE pick_no > 0
