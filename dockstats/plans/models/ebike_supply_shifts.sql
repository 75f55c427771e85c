WITH days AS (
    SELECT station_id, date, avg(ebikes) AS ebikes
    FROM observations
    WHERE station_id IS NOT NULL AND ebikes >= 0
    GROUP BY ALL
),
splits AS (
    SELECT
        station_id,
        split.date AS shift_date,
        count(*) FILTER (d.date < split.date) AS days_before,
        count(*) FILTER (d.date >= split.date) AS days_after,
        avg(d.ebikes) FILTER (d.date < split.date) AS mean_before,
        avg(d.ebikes) FILTER (d.date >= split.date) AS mean_after,
        1 - (
            days_before * var_pop(d.ebikes) FILTER (d.date < split.date)
            + days_after * var_pop(d.ebikes) FILTER (d.date >= split.date)
        ) / (count(*) * var_pop(d.ebikes)) AS explained
    FROM days AS split
    JOIN days AS d USING (station_id)
    GROUP BY station_id, split.date
    HAVING least(days_before, days_after) >= 3 AND round(var_pop(d.ebikes), 9) > 0
)
SELECT *
FROM splits
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(explained, 9) DESC, shift_date) = 1
