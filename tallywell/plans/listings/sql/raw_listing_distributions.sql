-- Histograms that account for every value, of the raw listings and of those that reach each rule.
WITH cells(stage, measure, x, bins, fixed_low, fixed_high) AS (
    SELECT 'raw', unnest(['airports_nearest', 'balcony', 'ceiling_height', 'city_centers_nearest',
               'days_exposition', 'floor', 'floors_total', 'kitchen_area', 'last_price',
               'living_area', 'parks_around3000', 'parks_nearest', 'ponds_around3000',
               'ponds_nearest', 'rooms', 'total_area', 'total_images']),
           unnest([airports_nearest, balcony, ceiling_height, city_centers_nearest,
               days_exposition, floor, floors_total, kitchen_area, last_price,
               living_area, parks_around3000, parks_nearest, ponds_around3000,
               ponds_nearest, rooms, total_area, total_images]), 10, NULL, NULL
    FROM $raw_listings
    UNION ALL
    SELECT 'before_trim', 'last_price', last_price, 40, 0, 50000000 FROM $screened_listings
    WHERE outcome IN ('last_price', 'rooms', 'total_area', 'kept')
    UNION ALL
    SELECT 'before_trim', 'rooms', if(rooms = 0 AND studio IS false, 1, rooms), 30, 0, 8
    FROM $screened_listings WHERE outcome IN ('rooms', 'total_area', 'kept')
    UNION ALL
    SELECT 'before_trim', 'total_area', total_area, 30, NULL, NULL FROM $screened_listings
    WHERE outcome IN ('total_area', 'kept')),
ranges AS (
    SELECT stage, measure, bins,
           coalesce(fixed_low, min(x) - if(min(x) = max(x), 0.5, 0), 0) AS low,
           coalesce(fixed_high, max(x) + if(min(x) = max(x), 0.5, 0), 1) AS high
    FROM cells GROUP BY stage, measure, bins, fixed_low, fixed_high),
placed AS (
    SELECT stage, measure, count(*) AS n,
           CASE WHEN x IS NULL THEN -2 WHEN x < low THEN -1 WHEN x > high THEN bins
                ELSE least(floor((x - low) * bins / (high - low) + 1e-9), bins - 1) END::INT AS bin
    FROM cells JOIN ranges USING (stage, measure, bins) GROUP BY 1, 2, 4)
SELECT stage, measure, bin,
       if(bin BETWEEN 0 AND bins - 1, low + bin * (high - low) / bins, NULL) AS bin_low,
       if(bin BETWEEN 0 AND bins - 1, low + (bin + 1) * (high - low) / bins, NULL) AS bin_high,
       coalesce(n, 0) AS listings
FROM (SELECT *, unnest(range(-2, bins + 1))::INT AS bin FROM ranges)
LEFT JOIN placed USING (stage, measure, bin)
