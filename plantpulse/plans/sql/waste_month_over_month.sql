-- Monthly waste tonnes per plant against the previous reported month, from the
-- latest figure of each stream in a calendar month.
WITH w AS (
  SELECT CAST(last_day(ts) AS TIMESTAMP) AS month_end, lower(rtrim(plant)) AS kp, plant, unit, value,
         row_number() OVER (PARTITION BY last_day(ts), lower(rtrim(plant)), lower(rtrim(tag))
             ORDER BY landed_at DESC,
                      CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST,
                      unit ASC NULLS FIRST) AS rn
  FROM waste
  WHERE ts IS NOT NULL
), t AS (
  SELECT month_end AS ts, kp, min(plant) AS plant,
         sum(CASE WHEN rn > 1 OR isnan(value) THEN NULL
                  WHEN lower(rtrim(unit)) = 't' THEN value
                  WHEN lower(rtrim(unit)) = 'kg' THEN value / 1000.0 END) AS total_tonnes
  FROM w GROUP BY month_end, kp
)
SELECT ts, plant, total_tonnes, lag(ts) OVER k AS previous_ts,
       lag(total_tonnes) OVER k AS previous_tonnes,
       total_tonnes - lag(total_tonnes) OVER k AS change_tonnes
FROM t WINDOW k AS (PARTITION BY kp ORDER BY ts)
