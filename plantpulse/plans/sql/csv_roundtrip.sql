-- The master read back from its CSV snapshot: unchanged, with NaN limits as NULL.
SELECT type, tag, sub_type, CASE WHEN isnan(alert_limit) THEN NULL ELSE alert_limit END AS alert_limit,
       unit, description
FROM tag_master
