-- Share of each sensor's reported minutes per day spent Good.
WITH a AS (
  SELECT day, min(plant) AS plant, min(tag) AS tag,
         CAST(coalesce(sum(minutes) FILTER (WHERE lower(rtrim(status)) = 'good'), 0) AS BIGINT)
           AS good_minutes,
         CAST(sum(minutes) AS BIGINT) AS total_minutes
  FROM {{tag_health_daily}}
  GROUP BY day, lower(rtrim(plant)), lower(rtrim(tag))
)
SELECT *, CASE WHEN total_minutes > 0 THEN good_minutes / total_minutes END AS availability
FROM a
