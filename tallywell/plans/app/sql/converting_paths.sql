-- The last three distinct actions up to each session's first view of contacts.
WITH changes AS (
    SELECT * FROM $session_events WHERE earlier_contacts = 0
    QUALIFY event_name IS DISTINCT FROM
            lag(event_name) OVER (PARTITION BY user_id, session_seq ORDER BY step)),
routes AS (SELECT user_id, list(event_name ORDER BY step) AS names FROM changes
           GROUP BY user_id, session_seq)
SELECT array_to_string(names[greatest(len(names) - 2, 1):], ' > ') AS path, count(*) AS sessions,
       count(DISTINCT user_id) AS users, 100 * sessions / sum(sessions) OVER () AS sessions_pct,
       row_number() OVER (ORDER BY sessions DESC, path)::INT AS path_rank
FROM routes WHERE 'contacts_show' IN names GROUP BY 1
