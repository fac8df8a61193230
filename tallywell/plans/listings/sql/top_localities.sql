-- The ten localities with the most priced listings.
SELECT locality_name,
       row_number() OVER (ORDER BY count(*) DESC, locality_name)::INT AS locality_rank,
       count(*) AS listings, avg(last_price / total_area) AS mean_price_square_meter
FROM $listings_clean WHERE total_area <> 0 GROUP BY 1 QUALIFY locality_rank <= 10
