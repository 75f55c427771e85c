WITH listed AS (
    SELECT *
    FROM typed_info
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, date, station_id
        ORDER BY captured_at DESC, capture_id DESC, entry_no DESC
    ) = 1
),
dates AS (
    SELECT feed_id, date, lag(date) OVER (PARTITION BY feed_id ORDER BY date) AS previous_date
    FROM (SELECT DISTINCT feed_id, date FROM listed)
    QUALIFY previous_date IS NOT NULL
),
compared AS (
    SELECT DISTINCT d.*, station_id
    FROM dates AS d
    JOIN listed AS l ON l.feed_id = d.feed_id AND l.date IN (d.date, d.previous_date)
),
changes AS (
    SELECT
        c.feed_id,
        c.date,
        c.station_id,
        unnest(CASE
            WHEN a.station_id IS NULL THEN ['added']
            WHEN b.station_id IS NULL THEN ['removed']
            ELSE [
                if(a.name IS DISTINCT FROM b.name, 'renamed', NULL),
                if(a.capacity IS DISTINCT FROM b.capacity, 'resized', NULL),
                if(a.lat IS DISTINCT FROM b.lat OR a.lon IS DISTINCT FROM b.lon, 'moved', NULL),
                if(a.is_charging_station IS DISTINCT FROM b.is_charging_station, 'charging', NULL)
            ]
        END) AS change,
        c.previous_date,
        a.capacity AS capacity_before,
        b.capacity AS capacity_after
    FROM compared AS c
    LEFT JOIN listed AS a
        ON a.feed_id = c.feed_id AND a.station_id = c.station_id AND a.date = c.previous_date
    LEFT JOIN listed AS b
        ON b.feed_id = c.feed_id AND b.station_id = c.station_id AND b.date = c.date
)
SELECT * FROM changes WHERE change IS NOT NULL
