-- Readings matched to a master row whose sub-type is present and not waste.
SELECT r.ts, r.plant, r.type, r.tag, r.value, r.status, m.sub_type, m.alert_limit
FROM readings r
JOIN tag_master m
  ON lower(rtrim(r.type)) = lower(rtrim(m.type)) AND lower(rtrim(r.tag)) = lower(rtrim(m.tag))
WHERE m.sub_type IS NOT NULL AND lower(rtrim(m.sub_type)) <> 'waste'
