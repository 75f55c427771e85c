WITH landed AS (
    SELECT 'status' AS feed_kind, *, count(*) AS copies FROM status_feed GROUP BY ALL
    UNION ALL
    SELECT 'info' AS feed_kind, *, count(*) AS copies FROM info_feed GROUP BY ALL
),
listed AS (
    SELECT
        * EXCLUDE (payload),
        CASE WHEN json_valid(payload) THEN payload END AS body,
        CASE WHEN json_type(body, '$.data.stations') = 'ARRAY'
            THEN json_extract(body, '$.data.stations[*]') END AS stations
    FROM landed
),
layout(feed_kind, keys, types) AS (
    VALUES
        ('status', ['station_id', 'status'], ['VARCHAR', 'NULL']),
        (
            'status',
            ['num_bikes_available', 'num_docks_available', 'num_docks_disabled', 'last_reported'],
            ['BIGINT', 'UBIGINT', 'NULL']
        ),
        (
            'status',
            ['is_charging_station', 'is_installed', 'is_renting', 'is_returning'],
            ['BOOLEAN', 'NULL']
        ),
        ('status', ['vehicle_types_available'], ['ARRAY']),
        ('info', ['station_id', 'name', 'physical_configuration', 'address'], ['VARCHAR', 'NULL']),
        ('info', ['lat', 'lon'], ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL']),
        ('info', ['capacity'], ['BIGINT', 'UBIGINT', 'NULL']),
        ('info', ['is_charging_station', 'is_virtual_station'], ['BOOLEAN', 'NULL'])
),
faults AS (
    SELECT
        feed_kind,
        capture_id,
        bool_or(key != 'last_reported' AND json_type(entry, '$.' || key) IS NULL) AS lacks_key,
        bool_or(NOT list_contains(types, json_type(entry, '$.' || key))) AS bad_value,
        bool_or(feed_kind = 'status' AND len([
            vehicle FOR vehicle IN json_extract(entry, '$.vehicle_types_available[*]')
            IF (
                json_type(vehicle, '$.vehicle_type_id') IN ('VARCHAR', 'NULL')
                AND json_type(vehicle, '$.count') IN ('BIGINT', 'UBIGINT', 'NULL')
            ) IS NOT TRUE
        ]) > 0) AS bad_vehicle
    FROM (SELECT feed_kind, capture_id, unnest(stations) AS entry FROM listed)
    JOIN (SELECT feed_kind, unnest(keys) AS key, types FROM layout) USING (feed_kind)
    GROUP BY feed_kind, capture_id
)
SELECT
    listed.*,
    CASE
        WHEN body IS NULL THEN 'not_json'
        WHEN stations IS NULL THEN 'no_stations'
        WHEN lacks_key THEN 'missing_key'
        WHEN bad_value OR bad_vehicle THEN 'wrong_type'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN feed_kind = 'status'
        THEN time_bucket(INTERVAL 10 MINUTE, captured_at + INTERVAL 5 MINUTE) END AS slot,
    strftime(coalesce(slot, captured_at), '%Y-%m-%d') AS date,
    strftime(slot, '%H') AS hour,
    strftime(slot, '%M') AS minute,
    coalesce(
        key_override, strftime(slot, '%Y%m%d_%H-%M'), strftime(captured_at, '%Y%m%d')
    ) AS snapshot_key
FROM listed
LEFT JOIN faults USING (feed_kind, capture_id)
