SELECT
    capture_id,
    entry_no,
    station_id AS id_text,
    CASE WHEN regexp_full_match(trim(station_id), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(station_id) AS INTEGER) END AS station_id,
    hour::INTEGER AS hour,
    minute::INTEGER AS minute
FROM raw_status
