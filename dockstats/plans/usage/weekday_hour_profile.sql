SELECT
    station_id,
    strftime(date, '%a') AS week_day,
    hour,
    count(*) AS readings,
    avg(bikes) AS mean_bikes,
    quantile_cont(bikes::DOUBLE, 0.1) AS p10_bikes,
    quantile_cont(bikes::DOUBLE, 0.5) AS median_bikes,
    quantile_cont(bikes::DOUBLE, 0.9) AS p90_bikes,
    avg((bikes > 0)::INTEGER) AS bike_chance,
    avg((docks > 0)::INTEGER) AS dock_chance
FROM readings
WHERE usable
GROUP BY ALL
