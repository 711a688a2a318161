-- Minutes per day, plant, tag and health status; the previous reading of a
-- tag is taken as the next one in descending order.
WITH m AS (
  SELECT lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg
  FROM tag_master
  WHERE sub_type IS NOT NULL AND lower(rtrim(sub_type)) <> 'waste'
), r AS (
  SELECT CAST(r.ts AS DATE) AS d, r.ts, r.plant, r.tag, r.status,
         lower(rtrim(r.plant)) AS kp, lower(rtrim(r.type)) AS ktt,
         lower(rtrim(r.tag)) AS kg, lower(rtrim(r.status)) AS ks
  FROM readings r JOIN m ON lower(rtrim(r.type)) = m.kt AND lower(rtrim(r.tag)) = m.kg
  WHERE r.ts IS NOT NULL
), g AS (
  SELECT *, date_diff('second',
           date_trunc('second', lead(ts) OVER (PARTITION BY d, kg
               ORDER BY ts DESC, kp DESC NULLS LAST, ktt DESC NULLS LAST, ks DESC NULLS LAST)),
           date_trunc('second', ts)) AS gap
  FROM r
)
SELECT d AS day, min(plant) AS plant, min(tag) AS tag, min(status) AS status,
       CAST(sum(gap) // 60 AS BIGINT) AS minutes
FROM g
GROUP BY d, kp, kg, ks
