-- Sessions under each timeout, from the gaps between consecutive events.
SELECT timeout_minutes, count(*) FILTER (gap IS NULL OR gap > 60 * timeout_minutes) AS sessions,
       sum(if(gap <= 60 * timeout_minutes, gap, 0)) / sessions AS mean_seconds,
       count(*) / sessions AS mean_events
FROM (SELECT gap, unnest([5, 10, 20, 30, 60, 120]) AS timeout_minutes FROM $session_events)
GROUP BY 1
