-- Each cohort user on each lifetime day, once under every group that they belong to.
WITH grid AS (SELECT *, unnest(range(14))::INT AS lifetime FROM $paid_cohort),
days AS (SELECT *, first_ts + to_days(lifetime + 1) AS day_end FROM grid),
seen AS (SELECT * FROM $typed_visits),
paid AS (SELECT * FROM $typed_purchases),
facts AS (
    SELECT *,
           EXISTS (FROM seen v WHERE v.user_id = d.user_id AND session_start < day_end
                   AND session_start >= day_end - INTERVAL 1 DAY) AS is_active,
           EXISTS (FROM paid p WHERE p.user_id = d.user_id AND event_dt < day_end) AS has_paid,
           (SELECT coalesce(sum(revenue), 0) FROM paid p
            WHERE p.user_id = d.user_id AND event_dt < day_end) AS revenue
    FROM days d)
SELECT * FROM (
    SELECT unnest(['all', 'device', 'region', 'channel']) AS dimension,
           unnest(['All users', device, region, channel]) AS dimension_value, *
    FROM facts)
WHERE dimension_value IS NOT NULL
