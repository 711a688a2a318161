-- Runs of consecutive readings above the limit per series (plant, type, tag,
-- limit): a run starts where the alarm state differs from the previous reading's.
WITH r AS (
  SELECT r.ts, r.plant, r.type, r.tag, m.alert_limit,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS v,
         lower(rtrim(r.plant)) AS kp, lower(rtrim(r.type)) AS kt, lower(rtrim(r.tag)) AS kg
  FROM readings r
  JOIN tag_master m
    ON lower(rtrim(r.type)) = lower(rtrim(m.type)) AND lower(rtrim(r.tag)) = lower(rtrim(m.tag))
  WHERE r.ts IS NOT NULL
), a AS (
  SELECT *, coalesce(v > alert_limit AND NOT isnan(alert_limit), false) AS alarm FROM r
), f AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(alarm) OVER w <> alarm THEN 1 ELSE 0 END AS start,
         min(plant) OVER (PARTITION BY kp, kt, kg, alert_limit) AS p,
         min(type) OVER (PARTITION BY kp, kt, kg, alert_limit) AS t,
         min(tag) OVER (PARTITION BY kp, kt, kg, alert_limit) AS g
  FROM a
  WINDOW w AS (PARTITION BY kp, kt, kg, alert_limit ORDER BY ts, v NULLS FIRST)
), i AS (
  SELECT *, sum(start) OVER (PARTITION BY kp, kt, kg, alert_limit ORDER BY ts, v NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM f
)
SELECT min(p) AS plant, min(t) AS type, min(g) AS tag, alert_limit, min(ts) AS start_ts,
       max(ts) AS last_ts, count(*) AS readings, max(v) AS peak_value
FROM i
WHERE alarm
GROUP BY kp, kt, kg, alert_limit, island
