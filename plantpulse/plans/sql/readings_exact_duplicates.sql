-- Sets of identical readings occurring at least twice.
SELECT ts, plant, type, tag, value, status, batch_id, landed_at, count(*) AS copies
FROM readings
GROUP BY ALL
HAVING count(*) >= 2
