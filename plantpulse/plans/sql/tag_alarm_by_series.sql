-- Alarm minutes with the previous reading taken within each plant's and
-- type's own series of a tag.
WITH m AS (
  SELECT lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg, alert_limit
  FROM tag_master
  WHERE sub_type IS NOT NULL AND lower(rtrim(sub_type)) <> 'waste'
), r AS (
  SELECT CAST(r.ts AS DATE) AS d, r.ts, r.plant, r.tag,
         CASE WHEN r.value IS NOT NULL AND NOT isnan(r.value) AND m.alert_limit IS NOT NULL
                   AND NOT isnan(m.alert_limit) AND r.value > m.alert_limit
              THEN 'Alarm' ELSE 'No Alarm' END AS alarm,
         lower(rtrim(r.plant)) AS kp, lower(rtrim(r.type)) AS ktt, lower(rtrim(r.tag)) AS kg
  FROM readings r JOIN m ON lower(rtrim(r.type)) = m.kt AND lower(rtrim(r.tag)) = m.kg
  WHERE r.ts IS NOT NULL
), g AS (
  SELECT *, date_diff('second',
           date_trunc('second', lead(ts) OVER (PARTITION BY d, kp, ktt, kg
               ORDER BY ts DESC, lower(alarm) DESC)),
           date_trunc('second', ts)) AS gap
  FROM r
)
SELECT d AS day, min(plant) AS plant, min(tag) AS tag, min(alarm) AS alarm,
       CAST(sum(gap) // 60 AS BIGINT) AS minutes
FROM g
GROUP BY d, kp, kg, lower(alarm)
