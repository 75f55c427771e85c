SELECT capture_id, entry_no, station_id, iconic_count, boost_count, efit_count FROM flatten_status
