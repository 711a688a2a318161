-- Landed rows labelled with the frame they go to.
WITH s AS (
  SELECT ts, plant, type, tag, value, CAST(NULL AS VARCHAR) AS unit, status, batch_id FROM readings
  UNION ALL
  SELECT ts, plant, type, tag, value, unit, status, batch_id FROM waste
)
SELECT CASE WHEN lower(rtrim(type)) = 'waste' THEN 'waste' ELSE 'emission' END AS frame, *
FROM s
