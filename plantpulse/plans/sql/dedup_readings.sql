-- The latest landed copy of each reading.
SELECT ts, plant, type, tag, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       status, batch_id, landed_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY ts, lower(rtrim(plant)), lower(rtrim(type)), lower(rtrim(tag))
      ORDER BY landed_at DESC,
               CASE WHEN value IS NULL OR isnan(value) THEN NULL ELSE value END DESC NULLS LAST,
               status ASC NULLS FIRST) AS rn
  FROM readings
  WHERE ts IS NOT NULL
)
WHERE rn = 1
