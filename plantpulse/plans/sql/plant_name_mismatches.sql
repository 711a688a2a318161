-- Raw plant spellings that are not exactly a plant name.
WITH s AS (
  SELECT 'readings' AS source, plant, count(*) AS rows FROM readings GROUP BY plant
  UNION ALL
  SELECT 'waste', plant, count(*) FROM waste GROUP BY plant
)
SELECT s.source, s.plant, s.rows,
       (SELECT min(p.plant) FROM plants p
        WHERE lower(rtrim(p.plant)) = lower(rtrim(s.plant))) AS matched_plant
FROM s
WHERE s.plant IS NULL OR s.plant NOT IN (SELECT plant FROM plants)
