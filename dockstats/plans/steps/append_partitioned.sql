SELECT * FROM stage_status
