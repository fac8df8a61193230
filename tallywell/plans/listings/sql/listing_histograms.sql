-- Equal-width bin counts per measure.
WITH cells AS (SELECT * FROM $listing_measures WHERE x IS NOT NULL),
layout(measure, bins, fixed_low, fixed_high) AS (VALUES
    ('total_area', 40, 0, 300), ('last_price', 40, 0, 35000000), ('floor', 40, 1, 40),
    ('days_exposition', 40, 1, 1700), ('living_area', 40, NULL, NULL),
    ('kitchen_area', 40, NULL, NULL),
    ('ceiling_height', 30, 2, 5), ('rooms', 30, NULL, NULL), ('floors_total', 15, NULL, NULL),
    ('city_centers_nearest', 15, NULL, NULL), ('airports_nearest', 15, NULL, NULL),
    ('parks_nearest', 15, NULL, NULL)),
ranges AS (
    SELECT measure, bins, coalesce(fixed_low, min(x) - if(min(x) = max(x), 0.5, 0)) AS low,
           coalesce(fixed_high, max(x) + if(min(x) = max(x), 0.5, 0)) AS high
    FROM cells JOIN layout USING (measure) GROUP BY measure, bins, fixed_low, fixed_high),
placed AS (
    SELECT measure, least(floor((x - low) * bins / (high - low) + 1e-9), bins - 1)::INT AS bin, x
    FROM cells JOIN ranges USING (measure) WHERE x BETWEEN low AND high)
SELECT measure, bin, low + bin * (high - low) / bins AS bin_low,
       low + (bin + 1) * (high - low) / bins AS bin_high, count(x) AS listings
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges) LEFT JOIN placed USING (measure, bin)
GROUP BY 1, 2, 3, 4
