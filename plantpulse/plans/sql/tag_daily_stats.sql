-- Daily reading count and value statistics per sensor series.
SELECT CAST(ts AS DATE) AS day, min(plant) AS plant, min(type) AS type, min(tag) AS tag,
       count(*) AS readings, count(v) AS value_count, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value
FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM readings)
WHERE ts IS NOT NULL
GROUP BY CAST(ts AS DATE), lower(rtrim(plant)), lower(rtrim(type)), lower(rtrim(tag))
