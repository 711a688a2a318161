-- Record ids held by several readings.
WITH u AS (
  SELECT plant, type, tag,
         plant || type || tag || '|' || CAST(epoch_us(ts) // 1000000 AS VARCHAR) || '.' ||
         coalesce(nullif(rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
           AS u_id
  FROM readings
)
SELECT u_id, count(*) AS rows, count(DISTINCT (plant, type, tag)) AS sources
FROM u
WHERE u_id IS NOT NULL
GROUP BY u_id
HAVING count(*) >= 2
