-- Devices whose first times of the screens rise strictly, per group and step.
WITH steps AS (
    SELECT exp_id, unnest([1, 2, 3, 4]) AS step,
           unnest(['home_view', 'offer_view', 'cart_view', 'payment_done']) AS event_name,
           unnest([count(home), count(*) FILTER (home < offer),
                   count(*) FILTER (home < offer AND offer < cart),
                   count(*) FILTER (home < offer AND offer < cart AND cart < paid)]) AS devices
    FROM (VALUES (246), (247), (248)) t(exp_id) LEFT JOIN $device_first_times USING (exp_id)
    GROUP BY 1)
SELECT *, 100 * devices / nullif(first_value(devices) OVER in_order, 0) AS pct_of_first,
       100 * devices / nullif(lag(devices) OVER in_order, 0) AS pct_of_previous
FROM steps WINDOW in_order AS (PARTITION BY exp_id ORDER BY step)
