-- Daily health minutes per sensor with one column per common status.
WITH h AS (SELECT *, lower(rtrim(status)) AS ks FROM {{tag_health_daily}})
SELECT day, min(plant) AS plant, min(tag) AS tag,
       max(minutes) FILTER (WHERE ks = 'good') AS good,
       max(minutes) FILTER (WHERE ks = 'bad') AS bad,
       max(minutes) FILTER (WHERE ks = 'comm fail') AS comm_fail,
       max(minutes) FILTER (WHERE ks = 'calibration') AS calibration,
       max(minutes) FILTER (WHERE ks = 'out of range') AS out_of_range,
       CAST(sum(minutes) FILTER (WHERE ks IS NULL OR ks NOT IN
            ('good', 'bad', 'comm fail', 'calibration', 'out of range')) AS BIGINT) AS other
FROM h
GROUP BY day, lower(rtrim(plant)), lower(rtrim(tag))
