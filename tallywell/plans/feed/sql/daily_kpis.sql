-- KPIs of every day with feed rows.
WITH feed AS (
    SELECT time::DATE AS day, count(DISTINCT user_id) AS dau,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
           count(DISTINCT user_id) FILTER (source = 'organic') AS organic_users,
           count(DISTINCT user_id) FILTER (source = 'ads') AS ads_users
    FROM feed_actions GROUP BY 1),
sent AS (SELECT time::DATE AS day, count(*) AS messages FROM message_actions GROUP BY 1)
SELECT day, dau, views, likes, round_even(100 * likes / nullif(views, 0), 0) / 100 AS ctr,
       coalesce(messages, 0) AS messages, organic_users, ads_users
FROM feed LEFT JOIN sent USING (day)
