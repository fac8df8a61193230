-- Every listing with its imputed and repaired height, and the outcome of the cleaning rules.
WITH filled AS (
    SELECT *, coalesce(ceiling_height, median(ceiling_height) OVER ()) AS filled_height
    FROM $raw_listings)
SELECT *,
       CASE filled_height WHEN 22.6 THEN 2.3 WHEN 24 THEN 2.4 WHEN 25 THEN 2.5 WHEN 26 THEN 2.6
            WHEN 27 THEN 2.7 WHEN 27.5 THEN 2.8 WHEN 32 THEN 3.2 ELSE filled_height END AS height,
       CASE WHEN floors_total IS NULL THEN 'no_floors_total'
            WHEN locality_name IS NULL THEN 'no_locality'
            WHEN height IS NULL OR height <= 2 OR height > 4.5 THEN 'ceiling_height'
            WHEN last_price IS NULL OR last_price = 12190 OR last_price >= 30000000
                THEN 'last_price'
            WHEN rooms IS NULL OR rooms >= 7 THEN 'rooms'
            WHEN total_area IS NULL OR total_area >= 200 THEN 'total_area'
            ELSE 'kept' END AS outcome
FROM filled
