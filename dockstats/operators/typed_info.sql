SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(trim(station_id), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(station_id) AS INTEGER) END AS station_id,
        date::DATE AS date
    ),
    string_split(name, ' / ')[1] AS street_1,
    string_split(name, ' / ')[2] AS street_2
FROM raw_info
