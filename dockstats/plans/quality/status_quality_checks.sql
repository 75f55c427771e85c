WITH checked AS (
    SELECT
        *,
        station_id IS NULL AS no_id,
        bikes IS NULL OR docks IS NULL OR disabled IS NULL AS has_null,
        bikes < 0 OR docks < 0 OR disabled < 0 AS has_negative,
        bikes != iconic_count + boost_count + efit_count AS types_differ,
        snapshot_key != strftime(slot, '%Y%m%d_%H-%M') AS key_differs
    FROM observations
)
SELECT
    feed_id,
    date,
    count(*) AS total_rows,
    count(*) FILTER (no_id) AS bad_id,
    count(*) FILTER (has_null) AS null_count,
    count(*) FILTER (has_negative) AS negative_count,
    count(*) FILTER (types_differ) AS type_mismatch,
    count(*) FILTER (key_differs) AS key_mismatch,
    count(*) FILTER (no_id OR has_null OR has_negative OR types_differ OR key_differs) AS failed_rows,
    count(station_id) - count(DISTINCT (station_id, slot)) FILTER (NOT no_id) AS surplus_rows
FROM checked
GROUP BY ALL
