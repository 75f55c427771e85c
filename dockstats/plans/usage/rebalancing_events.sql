SELECT
    s.station_id,
    s.slot,
    if(change > 0, 'drop_off', 'collection') AS direction,
    bikes_before,
    s.bikes AS bikes_after,
    date_diff('minute', s.slot, r.slot) AS minutes_held
FROM (FROM steps WHERE abs(change) >= 5 AND was_renting) AS s
ASOF LEFT JOIN (FROM readings WHERE kind IS NOT NULL) AS r
    ON r.station_id = s.station_id AND s.slot < r.slot
