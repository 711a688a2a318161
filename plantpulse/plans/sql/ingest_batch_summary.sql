-- Rows landed per table and the worst reading delay per ingest cycle.
WITH b AS (
  SELECT batch_id FROM readings UNION SELECT batch_id FROM waste
  UNION SELECT batch_id FROM master_updates
)
SELECT b.batch_id,
       coalesce(r.n, 0) AS readings_rows, coalesce(w.n, 0) AS waste_rows,
       coalesce(m.n, 0) AS master_rows, r.d AS max_delay_seconds
FROM b
LEFT JOIN (SELECT batch_id, count(*) AS n,
                  max(CASE WHEN ts IS NOT NULL
                           THEN (epoch_us(landed_at) - epoch_us(ts)) / 1e6 END) AS d
           FROM readings GROUP BY batch_id) r ON r.batch_id = b.batch_id
LEFT JOIN (SELECT batch_id, count(*) AS n FROM waste GROUP BY batch_id) w ON w.batch_id = b.batch_id
LEFT JOIN (SELECT batch_id, count(*) AS n FROM master_updates GROUP BY batch_id) m
  ON m.batch_id = b.batch_id
