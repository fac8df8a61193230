-- Spend per channel by week and by month.
WITH billed AS (SELECT * FROM $typed_costs WHERE dt IS NOT NULL AND channel IS NOT NULL)
SELECT 'week' AS grain, date_trunc('week', dt)::DATE AS period_start, channel,
       week(dt)::INT AS period_number, sum(costs) AS spend
FROM billed GROUP BY ALL
UNION ALL
SELECT 'month', date_trunc('month', dt)::DATE, channel, month(dt)::INT, sum(costs)
FROM billed GROUP BY ALL
