-- The stored readings as typed rows.
SELECT ts, plant, type, tag, value, status, batch_id, landed_at FROM readings
