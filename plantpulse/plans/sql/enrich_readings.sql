-- Each reading with the sub-type and limit of every matching master row.
SELECT r.ts, r.plant, r.type, r.tag, r.value, r.status, m.sub_type, m.alert_limit
FROM readings r
LEFT JOIN tag_master m
  ON lower(rtrim(r.type)) = lower(rtrim(m.type)) AND lower(rtrim(r.tag)) = lower(rtrim(m.tag))
