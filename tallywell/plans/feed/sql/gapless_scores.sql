-- Scores of every quarter hour up to the end of the run date, with silence counted as 0.
WITH sent AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS interval_start, count(*) AS messages,
           count(DISTINCT user_id) AS message_users
    FROM message_actions GROUP BY 1),
grid AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, min(time)),
                                  TIMESTAMP '2025-04-16 23:45:00', INTERVAL 15 MINUTE))
           AS interval_start
    FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions)),
metrics AS (
    SELECT interval_start,
           unnest(['users', 'likes', 'views', 'ctr', 'messages', 'message_users']) AS metric,
           unnest([ifnull(users, 0), ifnull(likes, 0), ifnull(views, 0), ctr,
                   ifnull(sent.messages, 0), ifnull(sent.message_users, 0)])::DOUBLE AS value
    FROM grid LEFT JOIN $interval_metrics USING (interval_start)
    LEFT JOIN sent USING (interval_start))
SELECT *, count(value) OVER past AS baseline_points, avg(value) OVER past AS baseline_mean,
       baseline_mean - 3 * stddev_samp(value) OVER past AS lower_bound,
       CASE WHEN lower_bound - value > 1e-9 THEN 100 * (value - baseline_mean) / baseline_mean
       END AS deviation_pct,
       coalesce(lower_bound - value > 1e-9, false) AS is_alert
FROM metrics
WINDOW past AS (PARTITION BY metric, interval_start::TIME ORDER BY interval_start
                ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
