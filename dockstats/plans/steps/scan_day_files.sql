SELECT * FROM raw_status WHERE starts_with(snapshot_key, '20230403')
