SELECT
    station_id,
    row_number() OVER (ORDER BY round(mean_ebikes, 9) DESC, station_id)::INTEGER AS rank,
    name, is_charging_station, hours, mean_ebikes
FROM (
    SELECT station_id, count(*) AS hours, avg(avg_ebikes_available) AS mean_ebikes
    FROM station_hours
    WHERE station_id IS NOT NULL AND avg_ebikes_available IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN current_stations USING (station_id)
QUALIFY rank <= 10
