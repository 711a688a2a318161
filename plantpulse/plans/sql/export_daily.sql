-- Emission and waste rows exported under the landing date of their batch.
WITH s AS (
  SELECT 'readings' AS source, ts, plant, type, tag, value, CAST(NULL AS VARCHAR) AS unit, status,
         batch_id, landed_at FROM readings
  UNION ALL
  SELECT 'waste', ts, plant, type, tag, value, unit, status, batch_id, landed_at FROM waste
)
SELECT CAST(landed_at AS DATE) AS run_date, source, ts, plant, type, tag,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, unit, status,
       plant || type || tag || '|' || CAST(epoch_us(ts) // 1000000 AS VARCHAR) || '.' ||
       coalesce(nullif(rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
         AS u_id,
       batch_id
FROM s
