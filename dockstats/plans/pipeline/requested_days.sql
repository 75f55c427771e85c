SELECT
    CASE
        WHEN coalesce(target_date, '') = '' THEN requested_at::DATE - 1
        WHEN regexp_full_match(target_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(target_date AS DATE)
    END AS date,
    count(*) AS requests,
    max(requested_at) AS last_run_at
FROM refresh_requests
WHERE date IS NOT NULL
GROUP BY ALL
