-- Both stored reports after running every report day, stacked.
SELECT day, plant, tag, 'health' AS report, status AS state, minutes FROM {{tag_health_daily}}
UNION ALL
SELECT day, plant, tag, 'alarm', alarm, minutes FROM {{tag_alarm_daily}}
