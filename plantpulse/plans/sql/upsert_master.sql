-- The master after applying the accepted updates; latest landing per key wins.
WITH u AS (
  SELECT DISTINCT batch_id, landed_at, type, tag, sub_type, alert_limit, unit, description FROM master_updates
), ok AS (
  SELECT *, lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg FROM u
  WHERE (lower(rtrim(type)), lower(rtrim(tag)), landed_at) IN (
    SELECT (lower(rtrim(type)), lower(rtrim(tag)), landed_at) FROM u GROUP BY ALL HAVING count(*) = 1)
), latest AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY kt, kg ORDER BY landed_at DESC) = 1
)
SELECT type, tag, sub_type, CASE WHEN isnan(alert_limit) THEN NULL ELSE alert_limit END AS alert_limit,
       unit, description
FROM tag_master m
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.kt IS NOT DISTINCT FROM lower(rtrim(m.type))
                                          AND l.kg = lower(rtrim(m.tag)))
UNION ALL
SELECT type, tag, sub_type, CASE WHEN isnan(alert_limit) THEN NULL ELSE alert_limit END,
       unit, description
FROM latest
