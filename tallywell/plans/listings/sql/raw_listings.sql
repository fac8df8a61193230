-- The listings with NaN as null.
SELECT first_day_exposition, floor, is_apartment, locality_name, open_plan, rooms, studio,
       total_images,
       if(isnan(COLUMNS('_nearest|_area|_around|balcony|ceiling|days_|floors_total|price')),
          NULL, COLUMNS('_nearest|_area|_around|balcony|ceiling|days_|floors_total|price'))
FROM listings
