-- The hourly statistics maintained from the stream equal the batch statistics.
SELECT * FROM {{hourly_tag_stats}}
