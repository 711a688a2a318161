-- For each landing date, midnight of the last day of the month before.
SELECT run_date, CAST(last_day(run_date - INTERVAL 1 MONTH) AS TIMESTAMP) AS month_end
FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS run_date FROM readings
      UNION SELECT DISTINCT CAST(landed_at AS DATE) FROM waste)
