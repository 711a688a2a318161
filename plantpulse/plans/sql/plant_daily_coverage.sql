-- Readings, distinct sensors and readings not Good per plant and day.
SELECT CAST(ts AS DATE) AS day, min(plant) AS plant, count(*) AS readings,
       count(DISTINCT lower(rtrim(tag))) AS tags,
       count(*) FILTER (WHERE status IS NULL OR lower(rtrim(status)) <> 'good') AS not_good
FROM readings
WHERE ts IS NOT NULL
GROUP BY CAST(ts AS DATE), lower(rtrim(plant))
