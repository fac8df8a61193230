-- Clean listings with all derived columns.
SELECT *, last_price / nullif(total_area, 0) AS price_square_meter,
       (isodow(first_day_exposition) - 1)::INT AS weekday_exposition,
       month(first_day_exposition)::INT AS month_exposition,
       year(first_day_exposition)::INT AS year_exposition,
       CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last'
            WHEN floor BETWEEN 2 AND floors_total THEN 'other' END AS floor_category,
       round_even(city_centers_nearest / 1000, 0)::BIGINT AS centre_km
FROM $listings_clean
