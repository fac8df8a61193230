-- Each week's users set against those of the week before.
WITH active AS (SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week FROM feed_actions),
flow AS (
    SELECT coalesce(a.week, b.week + 7) AS this_week,
           count(*) FILTER (a.week IS NOT NULL AND b.week IS NOT NULL) AS retained_users,
           count(*) FILTER (b.week IS NULL) AS new_users,
           -count(*) FILTER (a.week IS NULL AND b.week <> '2025-04-14') AS gone_users
    FROM active a FULL JOIN active b ON a.user_id = b.user_id AND a.week = b.week + 7
    GROUP BY 1)
SELECT this_week, this_week - 7 AS previous_week, retained_users, new_users, gone_users
FROM flow WHERE retained_users + new_users - gone_users > 0
