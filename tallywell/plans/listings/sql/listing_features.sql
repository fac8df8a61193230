-- The derived columns beside those they come from.
SELECT locality_name, first_day_exposition, last_price, total_area, floor, floors_total,
       price_square_meter, weekday_exposition, month_exposition, year_exposition,
       floor_category, centre_km
FROM $featured_listings
