WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY feed_kind, date) AS day_entries
    FROM (
        SELECT feed_kind, feed_id, captured_at::DATE AS date, unnest(stations) AS entry
        FROM judged_documents
    )
    WHERE json_type(entry) = 'OBJECT'
)
SELECT
    feed_kind,
    date,
    entry_key,
    count(*) AS entries_with_key,
    count(*) FILTER (json_type(entry, '/' || entry_key) = 'NULL') AS null_values,
    any_value(day_entries) - count(*) AS entries_without_key,
    count(DISTINCT feed_id) AS feeds,
    list_contains(if(
        feed_kind = 'status',
        [
            'station_id', 'status', 'num_bikes_available', 'num_docks_available',
            'num_docks_disabled', 'is_charging_station', 'is_installed', 'is_renting',
            'is_returning', 'last_reported', 'vehicle_types_available'
        ],
        [
            'station_id', 'name', 'physical_configuration', 'address', 'lat', 'lon', 'capacity',
            'is_charging_station', 'is_virtual_station'
        ]
    ), entry_key) AS is_declared
FROM (SELECT *, unnest(list_distinct(json_keys(entry))) AS entry_key FROM objects)
GROUP BY feed_kind, date, entry_key
