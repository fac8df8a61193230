-- Every event with its session, its step, the next name, and the contacts viewed before it.
WITH gaps AS (
    SELECT *, row_number() OVER by_user AS position,
           epoch(event_time - lag(event_time) OVER by_user) AS gap,
           (event_name = 'contacts_show')::INT AS is_contact
    FROM $app_events_prepared
    WINDOW by_user AS (PARTITION BY user_id ORDER BY event_time, event_name)),
split AS (
    SELECT *, (sum(if(gap <= 1800, 0, 1)) OVER by_user)::INT AS session_seq
    FROM gaps
    WINDOW by_user AS (PARTITION BY user_id ORDER BY position ROWS UNBOUNDED PRECEDING))
SELECT *, (row_number() OVER by_session)::INT AS step,
       lead(event_name) OVER by_session AS next_name,
       sum(is_contact) OVER by_session - is_contact AS earlier_contacts
FROM split
WINDOW by_session AS (PARTITION BY user_id, session_seq ORDER BY position ROWS UNBOUNDED PRECEDING)
