-- Metrics of every quarter hour with feed rows.
WITH feed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS interval_start,
           count(DISTINCT user_id) AS users,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM feed_actions GROUP BY 1),
sent AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS interval_start, count(*) AS messages,
           count(DISTINCT user_id) AS message_users
    FROM message_actions GROUP BY 1)
SELECT interval_start, strftime(interval_start, '%H:%M:%S') AS slot, users, views, likes,
       round_even(100 * likes / nullif(views, 0), 0) / 100 AS ctr, messages, message_users
FROM feed LEFT JOIN sent USING (interval_start)
