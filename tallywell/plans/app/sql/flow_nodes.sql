-- Actions at each of the first five steps.
SELECT (row_number() OVER (ORDER BY step, source_event) - 1)::INT AS node_id, step,
       source_event AS event_name, count(*) AS sessions,
       count(*) FILTER (target_event IS NULL) AS exits
FROM $path_steps WHERE step <= 5 GROUP BY step, source_event
