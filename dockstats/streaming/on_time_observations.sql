SELECT * FROM observations WHERE arrived_at <= slot + INTERVAL 60 MINUTE
