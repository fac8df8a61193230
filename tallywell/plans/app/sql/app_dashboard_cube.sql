-- Each of the eight grains counted by itself.
SELECT grain, if('day' IN grain, event_date::VARCHAR, 'all') AS day,
       if('source' IN grain, coalesce(source, 'unknown'), 'all') AS source,
       if('event' IN grain, event_name, 'all') AS event_name,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['total', 'day', 'source', 'event', 'day+source', 'day+event',
                        'source+event', 'day+source+event']) AS grain
      FROM $app_events_prepared)
GROUP BY 1, 2, 3, 4
