-- Gap seconds per day, plant and tag against the minutes of both reports.
WITH m AS (
  SELECT lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg
  FROM tag_master
  WHERE sub_type IS NOT NULL AND lower(rtrim(sub_type)) <> 'waste'
), r AS (
  SELECT CAST(r.ts AS DATE) AS d, r.ts, r.plant, r.tag,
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
), t AS (
  SELECT d, kp, kg, min(plant) AS plant, min(tag) AS tag, CAST(sum(gap) AS BIGINT) AS gap_seconds
  FROM g GROUP BY d, kp, kg
), h AS (
  SELECT day, lower(rtrim(plant)) AS kp, lower(rtrim(tag)) AS kg, CAST(sum(minutes) AS BIGINT) AS m
  FROM {{tag_health_daily}} GROUP BY ALL
), a AS (
  SELECT day, lower(rtrim(plant)) AS kp, lower(rtrim(tag)) AS kg, CAST(sum(minutes) AS BIGINT) AS m
  FROM {{tag_alarm_daily}} GROUP BY ALL
)
SELECT t.d AS day, t.plant, t.tag, t.gap_seconds, h.m AS health_minutes, a.m AS alarm_minutes
FROM t
LEFT JOIN h ON h.day = t.d AND h.kp IS NOT DISTINCT FROM t.kp AND h.kg = t.kg
LEFT JOIN a ON a.day = t.d AND a.kp IS NOT DISTINCT FROM t.kp AND a.kg = t.kg
