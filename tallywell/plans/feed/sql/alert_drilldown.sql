-- Each slice in an alert's quarter hour, beside its mean at that time on the 13 days before.
WITH sliced AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket, user_id, action,
           unnest(['gender', 'age', 'os', 'source']) AS dimension,
           unnest([gender::VARCHAR, age::VARCHAR, os, source]) AS stated
    FROM feed_actions),
counted AS (
    SELECT bucket, dimension, coalesce(stated, 'unknown') AS dimension_value,
           count(DISTINCT user_id) AS users, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes
    FROM sliced GROUP BY 1, 2, 3),
paired AS (
    SELECT interval_start, metric, dimension, dimension_value, baseline_points,
           baseline_mean - value AS whole_drop, bucket = interval_start AS is_current,
           CASE metric WHEN 'users' THEN users WHEN 'views' THEN views ELSE likes END AS amount
    FROM $alert_backtest JOIN counted ON bucket::TIME = interval_start::TIME
    WHERE metric IN ('users', 'views', 'likes')
      AND bucket BETWEEN interval_start - INTERVAL 13 DAY AND interval_start)
SELECT interval_start, metric, dimension, dimension_value,
       sum(if(is_current, amount, 0))::BIGINT AS value,
       sum(if(is_current, 0, amount)) / max(baseline_points) AS baseline_mean,
       (baseline_mean - value) / max(whole_drop) AS drop_share
FROM paired GROUP BY 1, 2, 3, 4
