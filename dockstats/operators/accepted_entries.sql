SELECT
    * EXCLUDE (body, stations),
    unnest(stations) AS entry,
    (generate_subscripts(stations, 1) - 1)::INTEGER AS entry_no
FROM judged_documents
WHERE verdict = 'ok'
