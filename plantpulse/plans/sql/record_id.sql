-- Record id: plant, type and tag run together, '|', then epoch seconds with
-- microseconds, trailing fraction zeros removed but one digit kept.
SELECT ts, plant, type, tag, batch_id,
       plant || type || tag || '|' || CAST(epoch_us(ts) // 1000000 AS VARCHAR) || '.' ||
       coalesce(nullif(rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
         AS u_id
FROM readings
