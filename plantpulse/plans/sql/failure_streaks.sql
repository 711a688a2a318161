-- Consecutive runs in which the same step failed, per job, step and plant.
WITH starts AS (
  SELECT run_id, min(processing_date) AS started FROM step_outcomes GROUP BY run_id
), per_run AS (
  SELECT job, step, plant, run_id, bool_or(error IS NOT NULL) AS failed,
         min(processing_date) FILTER (WHERE error IS NOT NULL) AS ff,
         max(processing_date) FILTER (WHERE error IS NOT NULL) AS fl
  FROM step_outcomes GROUP BY ALL
), ordered AS (
  SELECT p.*, s.started,
         row_number() OVER (PARTITION BY job, step, plant ORDER BY s.started, p.run_id)
         - row_number() OVER (PARTITION BY job, step, plant, failed ORDER BY s.started, p.run_id)
           AS island
  FROM per_run p JOIN starts s USING (run_id)
)
SELECT job, step, plant,
       arg_min(run_id, (started, run_id)) AS first_run_id,
       arg_max(run_id, (started, run_id)) AS last_run_id,
       count(*) AS runs,
       arg_min(ff, (started, run_id)) AS started_at,
       arg_max(fl, (started, run_id)) AS ended_at
FROM ordered
WHERE failed
GROUP BY job, step, plant, island
