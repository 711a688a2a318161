-- Periods over an hour without a reading, per sensor series.
WITH t AS (
  SELECT DISTINCT ts, lower(rtrim(plant)) AS kp, lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg
  FROM readings WHERE ts IS NOT NULL
), n AS (
  SELECT *, lag(ts) OVER (PARTITION BY kp, kt, kg ORDER BY ts) AS prev FROM t
), s AS (
  SELECT lower(rtrim(plant)) AS kp, lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg,
         min(plant) AS plant, min(type) AS type, min(tag) AS tag
  FROM readings WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT s.plant, s.type, s.tag, n.prev AS gap_start, n.ts AS gap_end,
       (epoch_us(n.ts) - epoch_us(n.prev)) / 1e6 AS gap_seconds
FROM n JOIN s ON s.kp IS NOT DISTINCT FROM n.kp AND s.kt IS NOT DISTINCT FROM n.kt AND s.kg = n.kg
WHERE (epoch_us(n.ts) - epoch_us(n.prev)) / 1e6 > 3600
