-- The health report under the stored table's column names.
SELECT day AS report_date, plant AS plant_name, tag AS sensor, status AS health_status,
       minutes AS duration_minutes
FROM {{tag_health_daily}}
