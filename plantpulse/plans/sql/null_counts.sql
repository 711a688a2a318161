-- NULLs and NaNs per column of every landed table.
SELECT 'readings' AS table_name, c.column_name, c.rows, c.null_count, c.nan_count
FROM (SELECT unnest([
  {'column_name': 'ts', 'rows': count(*), 'null_count': count(*) - count(ts), 'nan_count': 0},
  {'column_name': 'plant', 'rows': count(*), 'null_count': count(*) - count(plant), 'nan_count': 0},
  {'column_name': 'type', 'rows': count(*), 'null_count': count(*) - count(type), 'nan_count': 0},
  {'column_name': 'tag', 'rows': count(*), 'null_count': count(*) - count(tag), 'nan_count': 0},
  {'column_name': 'value', 'rows': count(*), 'null_count': count(*) - count(value),
   'nan_count': count(*) FILTER (WHERE isnan(value))},
  {'column_name': 'status', 'rows': count(*), 'null_count': count(*) - count(status), 'nan_count': 0},
  {'column_name': 'batch_id', 'rows': count(*), 'null_count': count(*) - count(batch_id), 'nan_count': 0},
  {'column_name': 'landed_at', 'rows': count(*), 'null_count': count(*) - count(landed_at), 'nan_count': 0}
]) AS c FROM readings)
UNION ALL
SELECT 'waste', c.column_name, c.rows, c.null_count, c.nan_count
FROM (SELECT unnest([
  {'column_name': 'ts', 'rows': count(*), 'null_count': count(*) - count(ts), 'nan_count': 0},
  {'column_name': 'plant', 'rows': count(*), 'null_count': count(*) - count(plant), 'nan_count': 0},
  {'column_name': 'type', 'rows': count(*), 'null_count': count(*) - count(type), 'nan_count': 0},
  {'column_name': 'tag', 'rows': count(*), 'null_count': count(*) - count(tag), 'nan_count': 0},
  {'column_name': 'value', 'rows': count(*), 'null_count': count(*) - count(value),
   'nan_count': count(*) FILTER (WHERE isnan(value))},
  {'column_name': 'unit', 'rows': count(*), 'null_count': count(*) - count(unit), 'nan_count': 0},
  {'column_name': 'status', 'rows': count(*), 'null_count': count(*) - count(status), 'nan_count': 0},
  {'column_name': 'batch_id', 'rows': count(*), 'null_count': count(*) - count(batch_id), 'nan_count': 0},
  {'column_name': 'landed_at', 'rows': count(*), 'null_count': count(*) - count(landed_at), 'nan_count': 0}
]) AS c FROM waste)
UNION ALL
SELECT 'tag_master', c.column_name, c.rows, c.null_count, c.nan_count
FROM (SELECT unnest([
  {'column_name': 'type', 'rows': count(*), 'null_count': count(*) - count(type), 'nan_count': 0},
  {'column_name': 'tag', 'rows': count(*), 'null_count': count(*) - count(tag), 'nan_count': 0},
  {'column_name': 'sub_type', 'rows': count(*), 'null_count': count(*) - count(sub_type), 'nan_count': 0},
  {'column_name': 'alert_limit', 'rows': count(*), 'null_count': count(*) - count(alert_limit),
   'nan_count': count(*) FILTER (WHERE isnan(alert_limit))},
  {'column_name': 'unit', 'rows': count(*), 'null_count': count(*) - count(unit), 'nan_count': 0},
  {'column_name': 'description', 'rows': count(*), 'null_count': count(*) - count(description), 'nan_count': 0}
]) AS c FROM tag_master)
UNION ALL
SELECT 'master_updates', c.column_name, c.rows, c.null_count, c.nan_count
FROM (SELECT unnest([
  {'column_name': 'batch_id', 'rows': count(*), 'null_count': count(*) - count(batch_id), 'nan_count': 0},
  {'column_name': 'landed_at', 'rows': count(*), 'null_count': count(*) - count(landed_at), 'nan_count': 0},
  {'column_name': 'type', 'rows': count(*), 'null_count': count(*) - count(type), 'nan_count': 0},
  {'column_name': 'tag', 'rows': count(*), 'null_count': count(*) - count(tag), 'nan_count': 0},
  {'column_name': 'sub_type', 'rows': count(*), 'null_count': count(*) - count(sub_type), 'nan_count': 0},
  {'column_name': 'alert_limit', 'rows': count(*), 'null_count': count(*) - count(alert_limit),
   'nan_count': count(*) FILTER (WHERE isnan(alert_limit))},
  {'column_name': 'unit', 'rows': count(*), 'null_count': count(*) - count(unit), 'nan_count': 0},
  {'column_name': 'description', 'rows': count(*), 'null_count': count(*) - count(description), 'nan_count': 0}
]) AS c FROM master_updates)
UNION ALL
SELECT 'plants', c.column_name, c.rows, c.null_count, c.nan_count
FROM (SELECT unnest([
  {'column_name': 'plant', 'rows': count(*), 'null_count': count(*) - count(plant), 'nan_count': 0},
  {'column_name': 'plant_abbr', 'rows': count(*), 'null_count': count(*) - count(plant_abbr), 'nan_count': 0},
  {'column_name': 'plant_code', 'rows': count(*), 'null_count': count(*) - count(plant_code), 'nan_count': 0},
  {'column_name': 'region', 'rows': count(*), 'null_count': count(*) - count(region), 'nan_count': 0}
]) AS c FROM plants)
UNION ALL
SELECT 'step_outcomes', c.column_name, c.rows, c.null_count, c.nan_count
FROM (SELECT unnest([
  {'column_name': 'run_id', 'rows': count(*), 'null_count': count(*) - count(run_id), 'nan_count': 0},
  {'column_name': 'job', 'rows': count(*), 'null_count': count(*) - count(job), 'nan_count': 0},
  {'column_name': 'run_date', 'rows': count(*), 'null_count': count(*) - count(run_date), 'nan_count': 0},
  {'column_name': 'batch_id', 'rows': count(*), 'null_count': count(*) - count(batch_id), 'nan_count': 0},
  {'column_name': 'processing_date', 'rows': count(*), 'null_count': count(*) - count(processing_date), 'nan_count': 0},
  {'column_name': 'plant', 'rows': count(*), 'null_count': count(*) - count(plant), 'nan_count': 0},
  {'column_name': 'step', 'rows': count(*), 'null_count': count(*) - count(step), 'nan_count': 0},
  {'column_name': 'sub_sections', 'rows': count(*), 'null_count': count(*) - count(sub_sections), 'nan_count': 0},
  {'column_name': 'file', 'rows': count(*), 'null_count': count(*) - count(file), 'nan_count': 0},
  {'column_name': 'error', 'rows': count(*), 'null_count': count(*) - count(error), 'nan_count': 0},
  {'column_name': 'error_loc', 'rows': count(*), 'null_count': count(*) - count(error_loc), 'nan_count': 0}
]) AS c FROM step_outcomes)
