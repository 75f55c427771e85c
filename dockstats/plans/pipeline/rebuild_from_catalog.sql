WITH information AS (
    SELECT *
    FROM typed_info
    WHERE starts_with(snapshot_key, (SELECT replace(max(date), '-', '') FROM raw_info))
), staged AS (
    SELECT * FROM observations WHERE filed_right
), hours AS (
    SELECT station_id, date, hour, avg(bikes) AS bikes FROM staged GROUP BY ALL
), stored (table_name, column_count, partitioned_by, date, station_id, amount) AS (
    SELECT 'stg_station_status', 19, 'date', date, station_id, bikes FROM staged
    UNION ALL
    SELECT 'stg_station_information', 12, NULL, date, station_id, capacity FROM information
    UNION ALL
    SELECT 'bike_availability', 15, 'date', hours.date, station_id, bikes
    FROM hours LEFT JOIN information USING (station_id)
)
SELECT
    table_name,
    date,
    count(*) AS row_count,
    count(DISTINCT station_id) AS stations,
    coalesce(sum(amount), 0) AS total,
    column_count,
    partitioned_by
FROM stored
GROUP BY ALL
