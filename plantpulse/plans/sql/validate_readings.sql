-- Landed readings that fail validation, with the first failing check.
SELECT CASE WHEN ts IS NULL THEN 'null_ts' WHEN plant IS NULL THEN 'null_plant'
            ELSE 'null_type' END AS reason,
       ts, plant, type, tag, value, status, batch_id, landed_at
FROM readings
WHERE ts IS NULL OR plant IS NULL OR type IS NULL
