WITH checked AS (
    SELECT
        capture_id,
        entry_no,
        unnest([
            if(station_id IS NULL, 'bad_id', NULL),
            if(listings > 1, 'repeated_id', NULL),
            if(replace(coalesce(name, ''), ' ', '') = '', 'no_name', NULL),
            if(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0), NULL, 'bad_position'),
            if(coalesce(capacity, 0) < 1 AND is_virtual_station IS NOT TRUE, 'bad_capacity', NULL)
        ]) AS rule,
        station_id,
        date
    FROM (
        SELECT *, count(station_id) OVER (PARTITION BY station_id, date) AS listings
        FROM (SELECT DISTINCT * FROM typed_info)
    )
)
SELECT * FROM checked WHERE rule IS NOT NULL
