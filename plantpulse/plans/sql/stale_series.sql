-- Series whose latest reading is over an hour older than their plant's latest.
WITH r AS (
  SELECT *, lower(rtrim(plant)) AS kp, lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg
  FROM readings WHERE ts IS NOT NULL
), s AS (
  SELECT kp, min(plant) AS plant, min(type) AS type, min(tag) AS tag, max(ts) AS last_ts
  FROM r GROUP BY kp, kt, kg
), p AS (
  SELECT kp, max(ts) AS plant_last_ts FROM r GROUP BY kp
)
SELECT s.plant, s.type, s.tag, s.last_ts, p.plant_last_ts,
       (epoch_us(p.plant_last_ts) - epoch_us(s.last_ts)) / 1e6 AS seconds_behind
FROM s JOIN p ON s.kp IS NOT DISTINCT FROM p.kp
WHERE (epoch_us(p.plant_last_ts) - epoch_us(s.last_ts)) / 1e6 > 3600
