-- Each monitored reading with the time of the previous monitored reading of
-- any tag on the same day.
WITH m AS (
  SELECT lower(rtrim(type)) AS kt, lower(rtrim(tag)) AS kg
  FROM tag_master
  WHERE sub_type IS NOT NULL AND lower(rtrim(sub_type)) <> 'waste'
), r AS (
  SELECT CAST(r.ts AS DATE) AS d, r.ts, r.plant, r.type, r.tag, r.status
  FROM readings r JOIN m ON lower(rtrim(r.type)) = m.kt AND lower(rtrim(r.tag)) = m.kg
  WHERE r.ts IS NOT NULL
)
SELECT d AS day, plant, type, tag, status, ts,
       lead(ts) OVER (PARTITION BY d ORDER BY ts DESC, lower(rtrim(plant)) DESC NULLS LAST,
                      lower(rtrim(type)) DESC NULLS LAST, lower(rtrim(tag)) DESC NULLS LAST,
                      lower(rtrim(status)) DESC NULLS LAST) AS prev_any_ts
FROM r
