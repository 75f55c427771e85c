SELECT capture_id, entry_no, date AS date_text, date::DATE AS date FROM raw_status
