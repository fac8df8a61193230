-- Active users by how many sets of attributes the feed showed for them in the last eight days.
WITH counted AS (
    SELECT event_date, messages_sent,
           (SELECT count(DISTINCT (gender, os, age)) FROM feed_actions f
            WHERE f.user_id = a.user_id AND time::DATE BETWEEN event_date - 7 AND event_date) AS n
    FROM $user_daily_activity a)
SELECT event_date, count(*) AS users, count(*) FILTER (n = 0) AS missing_users,
       count(*) FILTER (n > 1) AS repeated_users, sum(messages_sent)::BIGINT AS messages,
       sum(if(n = 0, messages_sent, 0))::BIGINT AS missing_messages,
       sum(if(n > 1, (n - 1) * messages_sent, 0))::BIGINT AS surplus_messages
FROM counted GROUP BY 1
