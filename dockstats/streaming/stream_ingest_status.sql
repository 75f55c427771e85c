SELECT * FROM ingest_status
