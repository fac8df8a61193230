-- Sessions and conversion per install source.
WITH users AS (
    SELECT source, user_id,
           epoch(min(event_time) FILTER (event_name = 'contacts_show') - min(event_time)) AS wait
    FROM $app_events_prepared WHERE source IS NOT NULL GROUP BY 1, 2),
lengths AS (
    SELECT source, count(*) AS sessions,
           median(duration_seconds) FILTER (duration_seconds > 0) AS median_session_seconds
    FROM users JOIN $app_sessions USING (user_id) GROUP BY 1)
SELECT source, count(*) AS users, sessions, median_session_seconds, count(wait) AS converters,
       count(wait) / count(*) AS conversion, median(wait) AS median_seconds_to_contact
FROM users JOIN lengths USING (source) GROUP BY source, sessions, median_session_seconds
