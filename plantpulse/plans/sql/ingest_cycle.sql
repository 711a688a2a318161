-- The stored readings after every landed batch: one row per landed reading,
-- NaN as NULL, with the record id.
SELECT ts, plant, type, tag, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, status,
       plant || type || tag || '|' || CAST(epoch_us(ts) // 1000000 AS VARCHAR) || '.' ||
       coalesce(nullif(rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
         AS u_id,
       batch_id
FROM readings
