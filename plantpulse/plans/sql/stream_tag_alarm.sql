-- The alarm report maintained from the readings stream equals the batch report.
SELECT * FROM {{tag_alarm_daily}}
