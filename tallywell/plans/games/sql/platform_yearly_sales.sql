-- Releases and sales per platform and year.
WITH cells AS (
    SELECT year_of_release, platform, count(*) AS releases, sum(total_sales) AS total_sales
    FROM $games_clean GROUP BY 1, 2)
SELECT *, (sum(releases) OVER market)::BIGINT AS year_releases,
       100 * total_sales / nullif(sum(total_sales) OVER market, 0) AS sales_pct,
       year_of_release >= 2014 AS recent
FROM cells WINDOW market AS (PARTITION BY year_of_release) QUALIFY platform IS NOT NULL
