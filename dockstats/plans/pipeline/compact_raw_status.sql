SELECT
    date::DATE AS date,
    feed_id,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT capture_id) AS captures,
    coalesce(sum(num_bikes_available), 0)::BIGINT AS bikes_total
FROM (SELECT *, count(*) AS copies FROM raw_status GROUP BY ALL)
GROUP BY ALL
