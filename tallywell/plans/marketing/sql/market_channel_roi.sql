-- Payback curves per market and channel.
SELECT CASE WHEN region = 'United States' THEN 'usa' ELSE 'europe' END AS market, channel, lifetime,
       count(*) AS cohort_size, avg(revenue) AS ltv, avg(acquisition_cost) AS cac,
       ltv / nullif(cac, 0) AS roi
FROM $cohort_user_days
WHERE dimension = 'channel' AND region IN ('United States', 'France', 'Germany', 'UK')
GROUP BY 1, 2, 3
