-- Monthly alarm minutes per plant from the daily alarm report.
SELECT CAST(date_trunc('month', day) AS DATE) AS month, min(plant) AS plant,
       CAST(coalesce(sum(minutes) FILTER (WHERE alarm = 'Alarm'), 0) AS BIGINT) AS alarm_minutes,
       count(DISTINCT lower(rtrim(tag))) FILTER (WHERE alarm = 'Alarm' AND minutes > 0)
         AS tags_in_alarm,
       CAST(sum(minutes) AS BIGINT) AS reported_minutes
FROM {{tag_alarm_daily}}
GROUP BY date_trunc('month', day), lower(rtrim(plant))
