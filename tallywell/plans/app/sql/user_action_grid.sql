-- Every user with every event name, zeros included; contacts count as 0 or 1 in the intensity.
WITH counts AS (SELECT user_id, event_name, count(*) AS n FROM $app_events_prepared GROUP BY 1, 2),
grid AS (
    SELECT user_id, bool_or(event_name = 'contacts_show') AS is_converter,
           unnest((SELECT list(DISTINCT event_name) FROM counts)) AS event_name
    FROM counts GROUP BY 1)
SELECT user_id, is_converter, event_name, coalesce(n, 0) AS n,
       if(event_name = 'contacts_show', is_converter::INT, coalesce(n, 0)) AS intensity
FROM grid LEFT JOIN counts USING (user_id, event_name)
