SELECT
    is_charging_station,
    later.hour,
    count(*) AS pairs,
    avg(earlier.avg_ebikes_available) AS mean_before,
    avg(later.avg_ebikes_available) AS mean_after,
    stddev_samp(later.avg_ebikes_available - earlier.avg_ebikes_available) / sqrt(count(*))
        AS std_error
FROM station_hours AS later
JOIN station_hours AS earlier
    ON earlier.station_id = later.station_id
    AND earlier.period_start = later.period_start - INTERVAL 7 DAY
LEFT JOIN current_stations AS s ON s.station_id = later.station_id
WHERE later.date BETWEEN DATE '2023-04-03' AND DATE '2023-04-09'
    AND later.avg_ebikes_available IS NOT NULL AND earlier.avg_ebikes_available IS NOT NULL
GROUP BY ALL
