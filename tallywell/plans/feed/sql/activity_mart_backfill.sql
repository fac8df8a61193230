-- Activity by gender, OS and age for every day, with attributes from the last eight days.
WITH sightings AS (SELECT DISTINCT user_id, time::DATE AS seen, gender, os, age FROM feed_actions),
described AS (
    SELECT DISTINCT a.*, s.gender::VARCHAR AS gender, s.os, s.age::VARCHAR AS age
    FROM $user_daily_activity a
    JOIN sightings s ON a.user_id = s.user_id AND s.seen BETWEEN a.event_date - 7 AND a.event_date)
SELECT event_date, dimension, dimension_value,
       sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(messages_received)::BIGINT AS messages_received,
       sum(messages_sent)::BIGINT AS messages_sent,
       sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent
FROM described UNPIVOT (dimension_value FOR dimension IN (gender, os, age))
GROUP BY 1, 2, 3
