SELECT
    station_id, num_bikes_available, num_docks_available, num_docks_disabled,
    reported AS last_reported,
    is_charging_station, status, is_installed, is_renting, is_returning,
    iconic_count, boost_count, efit_count, date, hour, minute,
    timezone('America/New_York', reported) AS last_reported_datetime,
    ebikes AS electric_count,
    strftime(date, '%a') AS week_day,
    filed_right,
    missed_nightly_run
FROM (
    SELECT
        *,
        to_timestamp(CASE WHEN last_reported BETWEEN 0 AND 253402300799 THEN last_reported END)
            AS reported
    FROM observations
)
