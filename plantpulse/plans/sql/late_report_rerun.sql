-- Report days with monitored readings landed after 06:30 the next day.
SELECT CAST(r.ts AS DATE) AS day, count(*) AS late_rows, max(r.landed_at) AS last_landed_at
FROM readings r
JOIN tag_master m
  ON lower(rtrim(r.type)) = lower(rtrim(m.type)) AND lower(rtrim(r.tag)) = lower(rtrim(m.tag))
WHERE r.ts IS NOT NULL AND m.sub_type IS NOT NULL AND lower(rtrim(m.sub_type)) <> 'waste'
  AND r.landed_at > CAST(CAST(r.ts AS DATE) + 1 AS TIMESTAMP) + INTERVAL 6 HOUR + INTERVAL 30 MINUTE
GROUP BY CAST(r.ts AS DATE)
