-- Readings above the alarm limit per day, plant and monitored sensor.
SELECT CAST(r.ts AS DATE) AS day, min(r.plant) AS plant, min(r.tag) AS tag, count(*) AS readings,
       count(*) FILTER (WHERE r.value > m.alert_limit AND NOT isnan(r.value)
                          AND NOT isnan(m.alert_limit)) AS exceedances
FROM readings r
JOIN tag_master m
  ON lower(rtrim(r.type)) = lower(rtrim(m.type)) AND lower(rtrim(r.tag)) = lower(rtrim(m.tag))
WHERE r.ts IS NOT NULL AND m.sub_type IS NOT NULL AND lower(rtrim(m.sub_type)) <> 'waste'
GROUP BY CAST(r.ts AS DATE), lower(rtrim(r.plant)), lower(rtrim(r.tag))
