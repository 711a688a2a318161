-- Total tonnes per month and plant from the latest figure of each stream.
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY ts, lower(rtrim(plant)), lower(rtrim(tag))
             ORDER BY landed_at DESC,
                      CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST,
                      unit ASC NULLS FIRST) AS rn,
         min(plant) OVER (PARTITION BY ts, lower(rtrim(plant))) AS p
  FROM waste
  WHERE ts IS NOT NULL
), l AS (
  SELECT ts, p, lower(rtrim(plant)) AS kp,
         CASE WHEN value IS NULL OR isnan(value) THEN NULL
              WHEN lower(rtrim(unit)) = 't' THEN value
              WHEN lower(rtrim(unit)) = 'kg' THEN value / 1000.0 END AS tonnes
  FROM w WHERE rn = 1
)
SELECT ts, min(p) AS plant, count(*) AS streams, sum(tonnes) AS total_tonnes,
       count(*) FILTER (WHERE tonnes IS NULL) AS unknown
FROM l
GROUP BY ts, kp
