SELECT * FROM stage_info
