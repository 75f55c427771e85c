SELECT
    station_id,
    count(avg_ebikes_available) FILTER (date < DATE '2023-04-03') AS hours_before,
    count(avg_ebikes_available) FILTER (date >= DATE '2023-04-03') AS hours_after,
    avg(avg_ebikes_available) FILTER (date < DATE '2023-04-03') AS mean_before,
    avg(avg_ebikes_available) FILTER (date >= DATE '2023-04-03') AS mean_after,
    mean_after - mean_before AS change,
    change / nullif(mean_before, 0) AS relative_change
FROM station_hours
WHERE station_id IS NOT NULL
GROUP BY station_id
