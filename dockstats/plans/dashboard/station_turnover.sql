SELECT station_id, name, capacity, count(*) AS steps, avg(abs(change)) / capacity AS turnover
FROM steps
JOIN current_stations USING (station_id)
WHERE capacity > 0
GROUP BY station_id, name, capacity
