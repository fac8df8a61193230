-- Unit price per kilometre from the main city's centre.
SELECT centre_km, count(*) AS listings, avg(price_square_meter) AS mean_price_square_meter
FROM $featured_listings
WHERE locality_name = 'Вурзельград' AND total_area <> 0 AND centre_km <> 999999 GROUP BY 1
