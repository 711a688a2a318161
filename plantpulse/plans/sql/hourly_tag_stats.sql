-- Hourly reading count, mean and max value per sensor series.
SELECT date_trunc('hour', ts) AS window_start, min(plant) AS plant, min(type) AS type,
       min(tag) AS tag, count(*) AS readings, avg(v) AS mean_value, max(v) AS max_value
FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM readings)
WHERE ts IS NOT NULL
GROUP BY date_trunc('hour', ts), lower(rtrim(plant)), lower(rtrim(type)), lower(rtrim(tag))
