SELECT * EXCLUDE (filed_right, missed_nightly_run) FROM typed_status WHERE date = DATE '2023-04-03'
