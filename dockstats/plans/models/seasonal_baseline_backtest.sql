WITH scored AS (
    SELECT
        station_id, h.period_start, h.avg_bikes_available AS actual,
        avg(past.avg_bikes_available) AS predicted
    FROM station_hours AS h
    JOIN station_hours AS past USING (station_id, hour, weekend)
    WHERE past.date < h.date
        AND h.avg_bikes_available IS NOT NULL AND past.avg_bikes_available IS NOT NULL
    GROUP BY ALL
)
SELECT
    station_id,
    count(*) AS scored_hours,
    avg(actual) AS mean_actual,
    avg(predicted) AS mean_predicted,
    avg(abs(actual - predicted)) AS mae,
    sqrt(avg((actual - predicted) ** 2)) AS rmse
FROM scored
GROUP BY ALL
