SELECT
    a AS station_id,
    row_number() OVER (PARTITION BY a ORDER BY round(distance_m, 3), b)::INTEGER AS rank,
    b AS neighbour_id,
    distance_m
FROM station_distances
WHERE a != b
QUALIFY rank <= 3
