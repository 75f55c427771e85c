SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(trim(station_id), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(station_id) AS INTEGER) END AS station_id,
        date::DATE AS date,
        hour::INTEGER AS hour,
        minute::INTEGER AS minute
    ),
    (date || ' ' || hour || ':' || minute)::TIMESTAMP AS slot,
    num_bikes_available AS bikes,
    boost_count + efit_count AS ebikes,
    num_docks_available AS docks,
    num_docks_disabled AS disabled,
    bikes >= 0 AND docks >= 0 AND bikes + docks > 0 AS usable,
    CASE WHEN bikes = 0 AND docks > 0 THEN 'empty' WHEN docks = 0 AND bikes > 0 THEN 'full' END AS kind,
    starts_with(snapshot_key, replace(date, '-', '')) AS filed_right,
    arrived_at > date::DATE + INTERVAL '25 hours 1 minute' AS missed_nightly_run
FROM raw_status
