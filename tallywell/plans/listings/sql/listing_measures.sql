-- One row per clean listing and described measure.
SELECT measure, x FROM $listings_clean UNPIVOT INCLUDE NULLS (x FOR measure IN (
    total_area, living_area, kitchen_area, last_price, rooms, ceiling_height, floor, floors_total,
    city_centers_nearest, airports_nearest, parks_nearest, days_exposition))
