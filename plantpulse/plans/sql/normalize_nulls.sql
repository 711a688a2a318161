-- Readings with NaN values turned into NULL.
SELECT ts, plant, type, tag, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       status, batch_id, landed_at
FROM readings
