SELECT * FROM raw_status
UNION ALL BY NAME
SELECT * REPLACE (TRY_CAST(trunc(last_reported) AS BIGINT) AS last_reported) FROM legacy_status
