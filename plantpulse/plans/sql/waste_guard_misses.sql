-- Batches with waste under other spellings only.
SELECT batch_id, count(*) AS rows, count(DISTINCT plant) AS plants
FROM waste
GROUP BY batch_id
HAVING bool_or(lower(rtrim(type)) = 'waste') AND NOT coalesce(bool_or(type = 'waste'), false)
