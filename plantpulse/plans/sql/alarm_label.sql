-- Enriched readings labelled Alarm when the value is strictly above the limit.
SELECT r.ts, r.plant, r.type, r.tag, r.value, m.alert_limit,
       CASE WHEN r.value > m.alert_limit AND NOT isnan(r.value) AND NOT isnan(m.alert_limit)
            THEN 'Alarm' ELSE 'No Alarm' END AS alarm
FROM readings r
LEFT JOIN tag_master m
  ON lower(rtrim(r.type)) = lower(rtrim(m.type)) AND lower(rtrim(r.tag)) = lower(rtrim(m.tag))
