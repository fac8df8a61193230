-- Listings per locality and speed of sale.
WITH rated AS (
    SELECT *, CASE WHEN days_exposition IS NULL THEN 'open'
                   WHEN days_exposition < quantile_cont(days_exposition, 0.25) OVER () THEN 'fast'
                   WHEN days_exposition >= quantile_cont(days_exposition, 0.75) OVER () THEN 'slow'
                   ELSE 'usual' END AS speed
    FROM $featured_listings)
SELECT locality_name, speed, count(*) AS listings,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY locality_name) AS locality_pct,
       median(days_exposition) AS median_days,
       median(price_square_meter) AS median_price_square_meter
FROM rated GROUP BY 1, 2
