-- Prices at each value of each factor.
WITH cells AS (
    SELECT last_price,
           unnest(['total_area', 'living_area', 'kitchen_area', 'rooms', 'floor_category',
                   'weekday_exposition', 'month_exposition', 'year_exposition']) AS factor,
           unnest([printf('%.1f', round_even(total_area * 10, 0) / 10),
                   printf('%.1f', round_even(living_area * 10, 0) / 10),
                   printf('%.1f', round_even(kitchen_area * 10, 0) / 10), rooms::VARCHAR,
                   floor_category, weekday_exposition::VARCHAR, month_exposition::VARCHAR,
                   year_exposition::VARCHAR]) AS factor_value,
           unnest([total_area, living_area, kitchen_area, rooms]) AS x
    FROM $featured_listings),
correlations AS (SELECT factor, corr(x, last_price) AS r FROM cells GROUP BY 1)
SELECT factor, factor_value, count(*) AS listings, avg(last_price) AS mean_price,
       median(last_price) AS median_price, if(isnan(r), NULL, r) AS price_r
FROM cells JOIN correlations USING (factor) WHERE factor_value IS NOT NULL
GROUP BY factor, factor_value, r HAVING factor <> 'rooms' OR count(*) > 60
