-- Readings and waste stacked by column name.
SELECT 'readings' AS source, ts, plant, type, tag, value, CAST(NULL AS VARCHAR) AS unit, status,
       batch_id, landed_at
FROM readings
UNION ALL
SELECT 'waste', ts, plant, type, tag, value, unit, status, batch_id, landed_at
FROM waste
