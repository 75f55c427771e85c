SELECT
    station_id,
    row_number() OVER (ORDER BY round(turnover, 9) DESC, station_id)::INTEGER AS rank,
    name, capacity, steps, turnover
FROM station_turnover
QUALIFY rank <= 10
