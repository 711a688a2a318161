-- Monitored readings above their alarm limit, with the limit and batch.
SELECT r.ts, r.plant, r.type, r.tag, r.value, m.alert_limit, r.batch_id
FROM readings r
JOIN tag_master m
  ON lower(rtrim(r.type)) = lower(rtrim(m.type)) AND lower(rtrim(r.tag)) = lower(rtrim(m.tag))
WHERE r.ts IS NOT NULL AND m.sub_type IS NOT NULL AND lower(rtrim(m.sub_type)) <> 'waste'
  AND r.value > m.alert_limit AND NOT isnan(r.value) AND NOT isnan(m.alert_limit)
