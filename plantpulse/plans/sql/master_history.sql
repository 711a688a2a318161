-- Every version of each master key with the period it was valid.
WITH u AS (
  SELECT DISTINCT batch_id, landed_at, type, tag, sub_type, alert_limit, unit, description FROM master_updates
), ok AS (
  SELECT * FROM u
  WHERE (lower(rtrim(type)), lower(rtrim(tag)), landed_at) IN (
    SELECT (lower(rtrim(type)), lower(rtrim(tag)), landed_at) FROM u GROUP BY ALL HAVING count(*) = 1)
), v AS (
  SELECT DISTINCT type, tag, sub_type, alert_limit, unit, description,
         CAST(NULL AS TIMESTAMP) AS valid_from FROM tag_master
  UNION ALL
  SELECT type, tag, sub_type, alert_limit, unit, description, landed_at FROM ok
), s AS (
  SELECT kt, kg, valid_from,
         lead(valid_from) OVER (PARTITION BY kt, kg ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM (SELECT DISTINCT lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg, valid_from FROM v)
)
SELECT v.type, v.tag, v.sub_type,
       CASE WHEN isnan(v.alert_limit) THEN NULL ELSE v.alert_limit END AS alert_limit,
       v.unit, v.description, v.valid_from, s.valid_to
FROM v JOIN s ON s.kt IS NOT DISTINCT FROM lower(rtrim(v.type)) AND s.kg = lower(rtrim(v.tag))
             AND s.valid_from IS NOT DISTINCT FROM v.valid_from
