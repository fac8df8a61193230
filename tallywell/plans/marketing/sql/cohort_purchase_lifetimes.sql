-- Every cohort user's purchases with their lifetime day.
SELECT user_id, first_ts, dt, channel, device, region, acquisition_cost, event_dt, revenue,
       floor((epoch(event_dt) - epoch(first_ts)) / 86400)::INT AS lifetime
FROM $paid_cohort
LEFT JOIN (SELECT * FROM $typed_purchases WHERE event_dt IS NOT NULL) USING (user_id)
