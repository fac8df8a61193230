-- Fourteen-day retention of weekly cohorts by first source.
WITH users AS (
    SELECT user_id, min(time) AS first_ts,
           first(source ORDER BY time, source) FILTER (source IS NOT NULL) AS source
    FROM feed_actions GROUP BY 1),
active AS (
    SELECT DISTINCT user_id, floor(epoch(time - first_ts) / 86400)::INT AS lifetime
    FROM feed_actions JOIN users USING (user_id)),
grid AS (
    SELECT *, unnest(range(14))::INT AS lifetime FROM users
    WHERE source IS NOT NULL AND first_ts::DATE <= (SELECT max(time)::DATE - 13 FROM feed_actions))
SELECT date_trunc('week', first_ts)::DATE AS cohort_week, source, lifetime,
       count(*) AS cohort_size, count(active.user_id) AS active_users,
       active_users / cohort_size AS retention
FROM grid LEFT JOIN active USING (user_id, lifetime) GROUP BY 1, 2, 3
