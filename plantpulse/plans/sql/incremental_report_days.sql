-- Report days touched by each ingest batch.
SELECT batch_id, CAST(ts AS DATE) AS day, count(*) AS rows, max(ts) AS last_ts
FROM readings
WHERE ts IS NOT NULL
GROUP BY ALL
