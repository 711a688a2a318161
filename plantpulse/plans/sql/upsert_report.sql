-- A health report stored from readings landed before 2025-11-01, with the rows
-- recomputed from all readings for the days from 2025-10-25 upserted into it.
WITH m AS (
  SELECT lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg
  FROM tag_master
  WHERE sub_type IS NOT NULL AND lower(rtrim(sub_type)) <> 'waste'
), base AS (
  SELECT CAST(r.ts AS DATE) AS d, r.ts, r.plant, r.tag, r.status, r.landed_at,
         lower(rtrim(r.plant)) AS kp, lower(rtrim(r.type)) AS ktt,
         lower(rtrim(r.tag)) AS kg, lower(rtrim(r.status)) AS ks
  FROM readings r JOIN m ON lower(rtrim(r.type)) = m.kt AND lower(rtrim(r.tag)) = m.kg
  WHERE r.ts IS NOT NULL
), old_g AS (
  SELECT *, date_diff('second', date_trunc('second', lead(ts) OVER (PARTITION BY d, kg
               ORDER BY ts DESC, kp DESC NULLS LAST, ktt DESC NULLS LAST, ks DESC NULLS LAST)),
           date_trunc('second', ts)) AS gap
  FROM base WHERE landed_at < TIMESTAMP '2025-11-01 00:00:00'
), old AS (
  SELECT d AS day, kp, kg, ks, min(plant) AS plant, min(tag) AS tag, min(status) AS status,
         CAST(sum(gap) // 60 AS BIGINT) AS minutes
  FROM old_g GROUP BY d, kp, kg, ks
), new_g AS (
  SELECT *, date_diff('second', date_trunc('second', lead(ts) OVER (PARTITION BY d, kg
               ORDER BY ts DESC, kp DESC NULLS LAST, ktt DESC NULLS LAST, ks DESC NULLS LAST)),
           date_trunc('second', ts)) AS gap
  FROM base WHERE ts >= TIMESTAMP '2025-10-25 00:00:00'
), new AS (
  SELECT d AS day, kp, kg, ks, min(plant) AS plant, min(tag) AS tag, min(status) AS status,
         CAST(sum(gap) // 60 AS BIGINT) AS minutes
  FROM new_g GROUP BY d, kp, kg, ks
)
SELECT day, plant, tag, status, minutes FROM new
UNION ALL
SELECT o.day, o.plant, o.tag, o.status, o.minutes FROM old o
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.day = o.day AND n.kp IS NOT DISTINCT FROM o.kp
                    AND n.kg = o.kg AND n.ks IS NOT DISTINCT FROM o.ks)
