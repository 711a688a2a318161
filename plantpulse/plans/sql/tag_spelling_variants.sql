-- Raw tag spellings of keys spelled more than one way.
WITH t AS (SELECT lower(rtrim(tag)) AS tag_key, tag, count(*) AS rows FROM readings GROUP BY tag)
SELECT tag_key, tag, rows
FROM t
WHERE tag_key IN (SELECT tag_key FROM t GROUP BY tag_key HAVING count(*) >= 2)
