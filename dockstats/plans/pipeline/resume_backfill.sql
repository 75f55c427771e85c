WITH hours AS (
    SELECT h.date, h.station_id, h.hour, count(*) AS matches
    FROM (SELECT DISTINCT date, station_id, hour FROM stage_status) AS h
    LEFT JOIN typed_info AS i
        ON i.station_id = h.station_id AND left(i.snapshot_key, 8) = strftime(h.date, '%Y%m%d')
    GROUP BY ALL
)
SELECT
    date,
    count(*) FILTER (filed_right) AS staged_rows,
    count(*) FILTER (NOT filed_right) AS set_aside_rows,
    coalesce(sum(bikes) FILTER (filed_right), 0)::BIGINT AS bikes_total,
    (SELECT count(*) FROM hours WHERE hours.date = o.date) AS station_hours,
    (SELECT coalesce(sum(matches), 0) FROM hours WHERE hours.date = o.date)::BIGINT
        AS availability_rows
FROM observations AS o
GROUP BY date
