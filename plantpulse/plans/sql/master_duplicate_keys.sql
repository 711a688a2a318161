-- Master keys held by two or more rows.
SELECT min(type) AS type, min(tag) AS tag, count(*) AS rows,
       count(DISTINCT (type, tag, sub_type, alert_limit, unit, description)) AS versions,
       min(CASE WHEN isnan(alert_limit) THEN NULL ELSE alert_limit END) AS min_limit,
       max(CASE WHEN isnan(alert_limit) THEN NULL ELSE alert_limit END) AS max_limit
FROM tag_master
GROUP BY lower(rtrim(type)), lower(rtrim(tag))
HAVING count(*) >= 2
