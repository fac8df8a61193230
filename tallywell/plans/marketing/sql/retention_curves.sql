-- Users active on each lifetime day, per group and payer flag.
SELECT dimension, dimension_value, payer, lifetime, count(*) AS cohort_size,
       count(*) FILTER (is_active) AS active_users, active_users / cohort_size AS retention
FROM $cohort_user_days GROUP BY 1, 2, 3, 4
