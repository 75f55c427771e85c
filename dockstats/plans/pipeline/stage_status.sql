SELECT * EXCLUDE (filed_right, missed_nightly_run) FROM typed_status WHERE filed_right
