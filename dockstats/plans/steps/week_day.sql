SELECT capture_id, entry_no, date, strftime(date, '%a') AS week_day FROM parse_date
