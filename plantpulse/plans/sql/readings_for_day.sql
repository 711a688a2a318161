-- The readings of 2025-11-01.
SELECT ts, plant, type, tag, value, status, batch_id, landed_at
FROM readings
WHERE CAST(ts AS DATE) = DATE '2025-11-01'
