-- Revenue so far per user against acquisition cost, per group and lifetime day.
SELECT dimension, dimension_value, lifetime, count(*) AS cohort_size,
       avg(revenue) AS ltv, avg(acquisition_cost) AS cac, ltv / nullif(cac, 0) AS roi
FROM $cohort_user_days GROUP BY 1, 2, 3
