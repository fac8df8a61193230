-- Box-plot figures of sales per current platform.
WITH placed AS (
    SELECT platform, total_sales AS x,
           quantile_cont(x, 0.25) OVER (PARTITION BY platform) AS q1,
           quantile_cont(x, 0.75) OVER (PARTITION BY platform) AS q3,
           greatest(q1 - x, x - q3) <= 1.5 * (q3 - q1) + 1e-9 AS is_inside
    FROM $games_clean WHERE year_of_release >= 2014 AND platform IS NOT NULL)
SELECT platform, count(*) AS games, q1, median(x) AS median, q3,
       min(x) FILTER (is_inside) AS lower_whisker, max(x) FILTER (is_inside) AS upper_whisker,
       count(*) FILTER (NOT is_inside) AS outliers
FROM placed GROUP BY platform, q1, q3
