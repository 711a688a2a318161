-- Failed and run steps per run date, job and step.
SELECT run_date, job, step, count(DISTINCT run_id) AS runs, count(*) AS steps,
       count(error) AS failures, count(DISTINCT run_id) FILTER (WHERE error IS NOT NULL) AS failed_runs
FROM step_outcomes
GROUP BY ALL
