-- Each clean device's first time on the four funnel screens.
SELECT exp_id,
       min(event_timestamp) FILTER (event_name = 'home_view') AS home,
       min(event_timestamp) FILTER (event_name = 'offer_view') AS offer,
       min(event_timestamp) FILTER (event_name = 'cart_view') AS cart,
       min(event_timestamp) FILTER (event_name = 'payment_done') AS paid
FROM $clean_experiment_events GROUP BY exp_id, device_id_hash
