SELECT
    *,
    max(docked_bikes) OVER (PARTITION BY feed_id, slot::DATE, stations) AS fleet_size,
    fleet_size - docked_bikes AS bikes_in_use,
    bikes_in_use / nullif(fleet_size, 0) AS in_use_share
FROM (
    SELECT feed_id, slot, count(*) AS stations, sum(bikes)::BIGINT AS docked_bikes
    FROM readings
    WHERE bikes >= 0
    GROUP BY ALL
)
