-- Sensors sending readings without a master row.
SELECT min(type) AS type, min(tag) AS tag, count(*) AS rows,
       count(DISTINCT lower(rtrim(plant))) AS plants, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM tag_master m
                  WHERE lower(rtrim(m.type)) = lower(rtrim(r.type))
                    AND lower(rtrim(m.tag)) = lower(rtrim(r.tag)))
GROUP BY lower(rtrim(type)), lower(rtrim(tag))
