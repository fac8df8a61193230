-- The stream ends up with the batch sessions.
SELECT * EXCLUDE (session_seq, duration_seconds, idle_seconds) FROM $app_sessions
