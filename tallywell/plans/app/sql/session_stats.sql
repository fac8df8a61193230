-- Distributions over sessions.
WITH sessions AS (SELECT * FROM $app_sessions),
measures(measure, x) AS (
    SELECT 'duration_all', duration_seconds::DOUBLE FROM sessions
    UNION ALL SELECT 'duration_positive', duration_seconds FROM sessions WHERE duration_seconds > 0
    UNION ALL SELECT 'events_per_session', sessions.events FROM sessions
    UNION ALL SELECT 'sessions_per_user', count(*) FROM sessions
              WHERE duration_seconds > 0 GROUP BY user_id)
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM (VALUES ('duration_all'), ('duration_positive'), ('events_per_session'),
             ('sessions_per_user')) t(measure)
LEFT JOIN measures USING (measure) GROUP BY 1
