-- Each channel's share of all dated spend.
SELECT channel, sum(costs) AS spend, sum(spend) OVER () AS total_spend,
       100 * spend / nullif(total_spend, 0) AS spend_pct
FROM $typed_costs WHERE dt IS NOT NULL GROUP BY 1 QUALIFY channel IS NOT NULL
