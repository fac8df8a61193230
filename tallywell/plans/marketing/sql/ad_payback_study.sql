-- Each group's figures on lifetime day 13, and the first day on which it broke even.
WITH curves AS (
    SELECT dimension, dimension_value, lifetime, count(*) AS cohort_size,
           avg(acquisition_cost) AS cac, avg(revenue) AS ltv, avg(has_paid::INT) AS conversion,
           avg(is_active::INT) FILTER (payer) AS payer_retention
    FROM $cohort_user_days GROUP BY 1, 2, 3)
SELECT dimension, dimension_value, cohort_size, cac, ltv, ltv / nullif(cac, 0) AS roi,
       min(lifetime) FILTER (cac <> 0 AND ltv >= cac)
           OVER (PARTITION BY dimension, dimension_value) AS payback_day,
       conversion, payer_retention
FROM curves QUALIFY lifetime = 13
