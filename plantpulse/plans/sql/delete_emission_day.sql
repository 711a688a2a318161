-- The landed readings without the Emission rows of 2025-11-01.
SELECT ts, plant, type, tag, value, status, batch_id, landed_at
FROM readings
WHERE NOT (coalesce(lower(rtrim(type)) = 'emission', false)
           AND coalesce(CAST(ts AS DATE) = DATE '2025-11-01', false))
