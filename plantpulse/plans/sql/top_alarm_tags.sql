-- The five tags with the most alarm minutes per day and plant.
WITH a AS (
  SELECT *, lower(rtrim(plant)) AS kp FROM {{tag_alarm_daily}}
  WHERE alarm = 'Alarm' AND minutes > 0
), r AS (
  SELECT day, min(plant) OVER (PARTITION BY day, kp) AS plant,
         CAST(row_number() OVER (PARTITION BY day, kp ORDER BY minutes DESC, lower(tag)) AS INTEGER)
           AS rank,
         tag, minutes AS alarm_minutes
  FROM a
)
SELECT * FROM r WHERE rank <= 5
