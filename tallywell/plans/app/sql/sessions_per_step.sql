-- Sessions that change action or end at each step.
SELECT step, count(DISTINCT (user_id, session_seq)) AS sessions,
       count(*) FILTER (target_event IS NULL) AS ending_sessions
FROM $path_steps GROUP BY 1
