-- First touch, payer flag and acquisition cost per user.
WITH users AS (
    SELECT user_id, min(session_start) AS first_ts, min(session_start)::DATE AS dt,
           first(channel ORDER BY session_start, channel) FILTER (channel IS NOT NULL) AS channel,
           first(device ORDER BY session_start, device) FILTER (device IS NOT NULL) AS device,
           first(region ORDER BY session_start, region) FILTER (region IS NOT NULL) AS region
    FROM $typed_visits WHERE user_id IS NOT NULL AND session_start IS NOT NULL GROUP BY 1),
buyers AS (SELECT DISTINCT user_id FROM $typed_purchases WHERE event_dt IS NOT NULL),
spend AS (SELECT dt, channel, sum(costs) AS costs FROM $typed_costs GROUP BY 1, 2)
SELECT user_id, first_ts, dt, date_trunc('month', dt)::DATE AS cohort_month, channel, device,
       region,
       buyers.user_id IS NOT NULL AS payer,
       coalesce(costs / count(*) OVER (PARTITION BY dt, channel), 0) AS acquisition_cost
FROM users LEFT JOIN buyers USING (user_id) LEFT JOIN spend USING (dt, channel)
