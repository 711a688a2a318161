-- Enriched readings flagged 1 when the value exceeds the limit, else 0.
SELECT r.ts, r.plant, r.type, r.tag, r.value, m.alert_limit,
       CAST(coalesce(r.value > m.alert_limit AND NOT isnan(r.value) AND NOT isnan(m.alert_limit),
                     false) AS INTEGER) AS alarm_flag
FROM readings r
LEFT JOIN tag_master m
  ON lower(rtrim(r.type)) = lower(rtrim(m.type)) AND lower(rtrim(r.tag)) = lower(rtrim(m.tag))
