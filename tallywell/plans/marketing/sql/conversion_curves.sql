-- Users who have paid by each lifetime day, per group.
SELECT dimension, dimension_value, lifetime, count(*) AS cohort_size,
       count(*) FILTER (has_paid) AS converted_users, converted_users / cohort_size AS conversion
FROM $cohort_user_days GROUP BY 1, 2, 3
