SELECT capture_id, entry_no, boost_count, efit_count, boost_count + efit_count AS electric_count
FROM raw_status
