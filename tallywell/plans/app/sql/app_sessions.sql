-- One row per 30-minute session.
SELECT user_id, session_seq, min(event_time) AS session_start, max(event_time) AS session_end,
       epoch(session_end - session_start)::BIGINT AS duration_seconds, count(*) AS events,
       bool_or(event_name = 'contacts_show') AS reached_contacts,
       max(gap) FILTER (gap > 1800)::BIGINT AS idle_seconds
FROM $session_events GROUP BY 1, 2
