SELECT capture_id, entry_no, name, street_1, street_2 FROM typed_info
