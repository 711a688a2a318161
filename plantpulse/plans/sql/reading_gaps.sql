-- Each monitored reading with the previous reading of its tag that day and the
-- second and minute boundaries crossed since then.
WITH m AS (
  SELECT lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg
  FROM tag_master
  WHERE sub_type IS NOT NULL AND lower(rtrim(sub_type)) <> 'waste'
), r AS (
  SELECT CAST(r.ts AS DATE) AS d, r.ts, r.plant, r.type, r.tag, r.status,
         lower(rtrim(r.plant)) AS kp, lower(rtrim(r.type)) AS ktt,
         lower(rtrim(r.tag)) AS kg, lower(rtrim(r.status)) AS ks
  FROM readings r JOIN m ON lower(rtrim(r.type)) = m.kt AND lower(rtrim(r.tag)) = m.kg
  WHERE r.ts IS NOT NULL
), g AS (
  SELECT *, lead(ts) OVER (PARTITION BY d, kg
             ORDER BY ts DESC, kp DESC NULLS LAST, ktt DESC NULLS LAST, ks DESC NULLS LAST) AS prev_ts
  FROM r
)
SELECT d AS day, plant, type, tag, status, ts, prev_ts,
       date_diff('second', date_trunc('second', prev_ts), date_trunc('second', ts)) AS second_diff,
       date_diff('minute', date_trunc('minute', prev_ts), date_trunc('minute', ts)) AS minute_diff
FROM g
