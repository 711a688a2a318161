-- Readings sent more than once for one sensor and instant.
SELECT ts, min(plant) AS plant, min(type) AS type, min(tag) AS tag, count(*) AS copies,
       count(DISTINCT batch_id) AS batches, count(DISTINCT value) AS distinct_values,
       count(DISTINCT lower(rtrim(status))) AS distinct_statuses,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM readings
WHERE ts IS NOT NULL
GROUP BY ts, lower(rtrim(plant)), lower(rtrim(type)), lower(rtrim(tag))
HAVING count(*) >= 2
