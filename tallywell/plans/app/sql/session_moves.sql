-- Moves between actions up to each session's first view of contacts; null is the session's end.
SELECT event_name, next_name, count(*) AS moves
FROM $session_events WHERE earlier_contacts = 0 AND event_name <> 'contacts_show' GROUP BY 1, 2
