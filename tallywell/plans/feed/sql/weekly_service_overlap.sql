-- Each week's feed users set against its senders.
WITH readers AS (SELECT DISTINCT date_trunc('week', time)::DATE AS week, user_id FROM feed_actions),
senders AS (SELECT DISTINCT date_trunc('week', time)::DATE AS week, user_id FROM message_actions)
SELECT week, count(*) FILTER (senders.user_id IS NULL) AS feed_only,
       count(*) FILTER (readers.user_id IS NULL) AS messenger_only,
       count(*) - feed_only - messenger_only AS both_services
FROM readers FULL JOIN senders USING (week, user_id) GROUP BY 1
