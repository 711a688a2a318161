-- The run log after each run replaced its job's earlier rows of the day.
WITH runs AS (
  SELECT run_date, job, run_id, min(processing_date) AS started FROM step_outcomes GROUP BY ALL
), last AS (
  SELECT run_date, job, arg_max(run_id, (started, run_id)) AS run_id FROM runs GROUP BY ALL
)
SELECT s.run_date AS day, 'Process Log' AS log_type, s.job AS pipeline, s.plant,
       CASE WHEN s.error IS NULL THEN s.step
            ELSE CASE WHEN s.error_loc IS NULL THEN NULL
                      ELSE left(string_split(s.error_loc, ' ')[-1],
                                greatest(length(string_split(s.error_loc, ' ')[-1]) - 2, 0)) END
       END AS method_name,
       s.sub_sections, s.file,
       CASE WHEN s.error IS NULL THEN 'NA' ELSE s.error END AS error,
       CASE WHEN s.error IS NULL THEN 'NA' ELSE s.error_loc END AS error_loc,
       CASE WHEN s.error IS NULL THEN 'passed' ELSE 'Failed' END AS status,
       s.processing_date
FROM step_outcomes s JOIN last USING (run_date, job, run_id)
