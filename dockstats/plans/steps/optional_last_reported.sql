SELECT capture_id, entry_no, station_id, last_reported FROM scan_status_feed
