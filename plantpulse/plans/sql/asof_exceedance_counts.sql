-- Exceedance counts against the master version valid when each reading was taken.
WITH h AS {{master_history}}
SELECT CAST(r.ts AS DATE) AS day, min(r.plant) AS plant, min(r.tag) AS tag, count(*) AS readings,
       count(*) FILTER (WHERE r.value > h.alert_limit AND NOT isnan(r.value)) AS exceedances
FROM readings r
JOIN h ON lower(rtrim(r.type)) = lower(rtrim(h.type)) AND lower(rtrim(r.tag)) = lower(rtrim(h.tag))
      AND (h.valid_from IS NULL OR h.valid_from <= r.ts) AND (h.valid_to IS NULL OR h.valid_to > r.ts)
WHERE r.ts IS NOT NULL AND h.sub_type IS NOT NULL AND lower(rtrim(h.sub_type)) <> 'waste'
GROUP BY CAST(r.ts AS DATE), lower(rtrim(r.plant)), lower(rtrim(r.tag))
