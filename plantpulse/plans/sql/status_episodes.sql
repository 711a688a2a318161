-- Runs of consecutive readings with the same health status per series: a run
-- starts where the status differs from the previous reading's.
WITH r AS (
  SELECT ts, plant, type, tag, status, lower(rtrim(status)) AS ks,
         lower(rtrim(plant)) AS kp, lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg
  FROM readings WHERE ts IS NOT NULL
), f AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(ks) OVER w IS DISTINCT FROM ks
                 THEN 1 ELSE 0 END AS start,
         min(plant) OVER (PARTITION BY kp, kt, kg) AS p,
         min(type) OVER (PARTITION BY kp, kt, kg) AS t,
         min(tag) OVER (PARTITION BY kp, kt, kg) AS g
  FROM r
  WINDOW w AS (PARTITION BY kp, kt, kg ORDER BY ts, ks NULLS FIRST)
), i AS (
  SELECT *, sum(start) OVER (PARTITION BY kp, kt, kg ORDER BY ts, ks NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM f
), e AS (
  SELECT kp, kt, kg, island, min(p) AS plant, min(t) AS type, min(g) AS tag,
         min(status) AS status, min(ts) AS start_ts, max(ts) AS last_ts, count(*) AS readings
  FROM i GROUP BY kp, kt, kg, island
)
SELECT plant, type, tag, status, start_ts, last_ts,
       lead(start_ts) OVER (PARTITION BY kp, kt, kg ORDER BY island) AS next_ts, readings
FROM e
