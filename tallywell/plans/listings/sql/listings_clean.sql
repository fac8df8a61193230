-- The kept listings, imputed, repaired and typed.
WITH sized AS (
    SELECT *, avg(living_area) OVER () AS mean_living, avg(kitchen_area) OVER () AS mean_kitchen,
           avg(total_area) OVER () AS mean_total,
           try_strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S') AS published
    FROM $screened_listings WHERE floors_total IS NOT NULL)
SELECT airports_nearest, trunc(coalesce(balcony, 0))::INT AS balcony, height AS ceiling_height,
       city_centers_nearest, days_exposition,
       CASE WHEN strftime(published, '%Y-%m-%dT%H:%M:%S') = first_day_exposition THEN published
       END AS first_day_exposition,
       floor, trunc(floors_total)::INT AS floors_total,
       coalesce(is_apartment, false) AS is_apartment,
       coalesce(kitchen_area, total_area * mean_kitchen / mean_total) AS kitchen_area, last_price,
       coalesce(living_area, total_area * mean_living / mean_total) AS living_area,
       replace(replace(locality_name, 'посёлок', 'поселок'), 'поселок городского типа', 'поселок')
           AS locality_name,
       open_plan, parks_around3000, parks_nearest, ponds_around3000, ponds_nearest,
       if(rooms = 0 AND studio IS false, 1, rooms) AS rooms, studio, total_area, total_images
FROM sized WHERE outcome = 'kept'
