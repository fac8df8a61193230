-- Session steps at which the action changes or the session ends.
SELECT user_id, session_seq, step, event_time, event_name AS source_event, next_name AS target_event
FROM $session_events WHERE event_name IS DISTINCT FROM next_name
