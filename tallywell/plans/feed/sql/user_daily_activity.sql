-- Feed and messenger activity per day and user.
WITH feed AS (
    SELECT time::DATE AS event_date, user_id,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM feed_actions GROUP BY 1, 2),
received AS (
    SELECT time::DATE AS event_date, receiver_id AS user_id,
           count(*) AS messages, count(DISTINCT m.user_id) AS users
    FROM message_actions m GROUP BY 1, 2),
sent AS (
    SELECT time::DATE AS event_date, user_id,
           count(*) AS messages, count(DISTINCT receiver_id) AS users
    FROM message_actions GROUP BY 1, 2)
SELECT event_date, user_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(received.messages, 0) AS messages_received,
       coalesce(sent.messages, 0) AS messages_sent,
       coalesce(received.users, 0) AS users_received, coalesce(sent.users, 0) AS users_sent
FROM feed FULL JOIN received USING (event_date, user_id) FULL JOIN sent USING (event_date, user_id)
