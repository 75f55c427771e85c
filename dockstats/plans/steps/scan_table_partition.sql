SELECT * FROM stage_status WHERE date = DATE '2023-04-03'
