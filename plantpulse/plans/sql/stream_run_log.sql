-- The run log maintained from the stream equals the batch run log.
SELECT * FROM {{replace_run_log}}
