-- Size and period of the log, and events per user.
WITH log AS (SELECT * FROM $app_events_prepared)
SELECT * FROM (
    SELECT count(*) AS events, count(DISTINCT event_name) AS event_kinds,
           count(DISTINCT user_id) AS users, min(event_date) AS first_date,
           max(event_date) AS last_date
    FROM log)
POSITIONAL JOIN (
    SELECT avg(n) AS mean, stddev_samp(n) AS sd, min(n) AS minimum, quantile_cont(n, 0.25) AS q1,
           median(n) AS median, quantile_cont(n, 0.75) AS q3, max(n) AS maximum
    FROM (SELECT count(*) AS n FROM log GROUP BY user_id))
