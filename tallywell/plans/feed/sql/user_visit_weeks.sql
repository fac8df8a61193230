-- Each user's active weeks and current status.
SELECT user_id, list(week ORDER BY week) AS weeks_visited,
       CASE WHEN bool_or(week = '2025-04-14') AND bool_or(week = '2025-04-07') THEN 'retained'
            WHEN bool_or(week = '2025-04-14') THEN 'new'
            WHEN bool_or(week = '2025-04-07') THEN 'gone' END AS status
FROM (SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week FROM feed_actions)
GROUP BY 1
