SELECT * EXCLUDE (filed_right, missed_nightly_run)
FROM typed_status
WHERE filed_right AND (NOT missed_nightly_run OR date = DATE '2023-04-03')
