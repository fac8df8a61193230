-- Quartiles of the seconds between screens, among devices that took them in order.
WITH firsts AS (SELECT * FROM $device_first_times),
hops(exp_id, step, event_name, seconds) AS (
    SELECT exp_id, 2, 'offer_view', epoch(offer - home) FROM firsts WHERE home < offer
    UNION ALL SELECT exp_id, 3, 'cart_view', epoch(cart - offer) FROM firsts
              WHERE home < offer AND offer < cart
    UNION ALL SELECT exp_id, 4, 'payment_done', epoch(paid - cart) FROM firsts
              WHERE home < offer AND offer < cart AND cart < paid)
SELECT exp_id, step, event_name, quantile_cont(seconds, 0.25) AS q1_seconds,
       median(seconds) AS median_seconds, quantile_cont(seconds, 0.75) AS q3_seconds
FROM hops GROUP BY 1, 2, 3
