-- Every step outcome as a run-log row.
SELECT run_date AS day, 'Process Log' AS log_type, job AS pipeline, plant,
       CASE WHEN error IS NULL THEN step
            ELSE CASE WHEN error_loc IS NULL THEN NULL
                      ELSE left(string_split(error_loc, ' ')[-1],
                                greatest(length(string_split(error_loc, ' ')[-1]) - 2, 0)) END
       END AS method_name,
       sub_sections, file,
       CASE WHEN error IS NULL THEN 'NA' ELSE error END AS error,
       CASE WHEN error IS NULL THEN 'NA' ELSE error_loc END AS error_loc,
       CASE WHEN error IS NULL THEN 'passed' ELSE 'Failed' END AS status,
       processing_date
FROM step_outcomes
