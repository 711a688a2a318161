-- The waste table after applying every batch in order: a batch with a row of
-- type exactly 'waste' deletes the stored rows at the previous month's end,
-- then every batch is appended.  A row survives unless a later batch with the
-- guard addresses its timestamp.
WITH g AS (
  SELECT batch_id, CAST(last_day(min(CAST(landed_at AS DATE)) - INTERVAL 1 MONTH) AS TIMESTAMP)
           AS month_end
  FROM waste GROUP BY batch_id HAVING bool_or(type = 'waste')
)
SELECT ts, plant, type, tag, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, unit, status,
       plant || type || tag || '|' || CAST(epoch_us(ts) // 1000000 AS VARCHAR) || '.' ||
       coalesce(nullif(rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
         AS u_id,
       batch_id
FROM waste w
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.month_end = w.ts AND g.batch_id > w.batch_id)
