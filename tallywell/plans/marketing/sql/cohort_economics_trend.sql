-- Day-13 economics per group and acquisition date, with moving averages.
WITH daily AS (
    SELECT dimension, dimension_value, dt, count(*) AS cohort_size, avg(revenue) AS ltv,
           nullif(avg(acquisition_cost), 0) AS cac, ltv / cac AS roi,
           avg(has_paid::INT) AS conversion
    FROM $cohort_user_days WHERE lifetime = 13 GROUP BY 1, 2, 3),
grid AS (
    SELECT *, CASE WHEN dimension = 'all' THEN 7 ELSE 14 END AS n
    FROM (SELECT DISTINCT dimension, dimension_value FROM daily)
    JOIN (SELECT DISTINCT dimension, dt FROM daily) USING (dimension))
SELECT dimension, dimension_value, dt, coalesce(cohort_size, 0) AS cohort_size,
       ltv, cac, roi, conversion,
       CASE WHEN count(ltv) OVER money = n THEN avg(ltv) OVER money END AS ltv_smooth,
       CASE WHEN count(cac) OVER money = n THEN avg(cac) OVER money END AS cac_smooth,
       CASE WHEN count(roi) OVER money = n THEN avg(roi) OVER money END AS roi_smooth,
       CASE WHEN count(conversion) OVER week = 7 THEN avg(conversion) OVER week END
           AS conversion_smooth
FROM grid LEFT JOIN daily USING (dimension, dimension_value, dt)
WINDOW money AS (PARTITION BY dimension, dimension_value ORDER BY dt ROWS n - 1 PRECEDING),
       week AS (PARTITION BY dimension, dimension_value ORDER BY dt ROWS 6 PRECEDING)
