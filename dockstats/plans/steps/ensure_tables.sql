SELECT
    'stg_station_status' AS table_name,
    19 AS column_count,
    'date' AS partitioned_by,
    'station_id, hour' AS clustered_by,
    count(*) AS row_count
FROM scan_table_partition
UNION ALL
SELECT 'stg_station_information', 12, NULL, 'station_id', count(*) FROM stage_info
UNION ALL
SELECT 'bike_availability', 15, 'date', 'station_id, period_start', count(*)
FROM daily_refresh
WHERE date = DATE '2023-04-03'
