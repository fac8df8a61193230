-- Day-13 retention per group, payer flag and acquisition date, with a moving average.
WITH daily AS (
    SELECT dimension, dimension_value, payer, dt, count(*) AS cohort_size,
           avg(is_active::INT) AS retention
    FROM $cohort_user_days WHERE lifetime = 13 GROUP BY 1, 2, 3, 4)
SELECT dimension, dimension_value, payer, dt, coalesce(cohort_size, 0) AS cohort_size, retention,
       CASE WHEN count(retention) OVER week = 7 THEN avg(retention) OVER week END
           AS retention_smooth
FROM (SELECT DISTINCT dimension, dimension_value, payer FROM daily)
JOIN (SELECT DISTINCT dimension, payer, dt FROM daily) USING (dimension, payer)
LEFT JOIN daily USING (dimension, dimension_value, payer, dt)
WINDOW week AS (PARTITION BY dimension, dimension_value, payer ORDER BY dt ROWS 6 PRECEDING)
