-- DuckDB counts edits in bytes, so each pair's characters are first recoded to one byte each.
WITH named AS (
    SELECT station_id, string_split(replace(lower(name), ' ', ''), '') AS letters
    FROM located_stations
    WHERE replace(name, ' ', '') != ''
),
nearby AS (
    SELECT d.*, x.letters AS xs, y.letters AS ys, list_sort(list_distinct(xs || ys)) AS alphabet
    FROM station_distances AS d
    JOIN named AS x ON x.station_id = d.a
    JOIN named AS y ON y.station_id = d.b
    WHERE a < b AND distance_m <= 100
)
SELECT
    a AS station_a,
    b AS station_b,
    distance_m,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN xs], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN ys], '')
    )::INTEGER AS name_edits
FROM nearby
WHERE name_edits <= 3
