-- The latest figure per month, plant and waste stream.
WITH w AS (
  SELECT *, min(plant) OVER k AS p, min(tag) OVER k AS g, count(*) OVER k AS sends,
         row_number() OVER (k ORDER BY landed_at DESC,
                            CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST,
                            unit ASC NULLS FIRST) AS rn
  FROM waste
  WHERE ts IS NOT NULL
  WINDOW k AS (PARTITION BY ts, lower(rtrim(plant)), lower(rtrim(tag)))
), d AS (
  SELECT ts, lower(rtrim(plant)) AS kp, lower(rtrim(tag)) AS kg, count(DISTINCT value) AS dv
  FROM waste WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT w.ts, w.p AS plant, w.g AS tag, CASE WHEN isnan(w.value) THEN NULL ELSE w.value END AS value,
       w.unit, w.status, w.landed_at, w.sends, d.dv AS distinct_values
FROM w JOIN d ON d.ts = w.ts AND d.kp = lower(rtrim(w.plant)) AND d.kg = lower(rtrim(w.tag))
WHERE w.rn = 1
