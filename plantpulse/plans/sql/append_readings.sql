-- Both stored tables after appending every landed batch, stacked.
SELECT 'readings' AS target, ts, plant, type, tag,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, status,
       plant || type || tag || '|' || CAST(epoch_us(ts) // 1000000 AS VARCHAR) || '.' ||
       coalesce(nullif(rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
         AS u_id,
       batch_id
FROM readings
UNION ALL
SELECT 'waste', ts, plant, type, tag, CASE WHEN isnan(value) THEN NULL ELSE value END, status,
       plant || type || tag || '|' || CAST(epoch_us(ts) // 1000000 AS VARCHAR) || '.' ||
       coalesce(nullif(rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0'),
       batch_id
FROM waste
