-- Raw category values by frequency.
WITH cells(field, value) AS (
    SELECT 'mobile_events.event_name', event_name FROM mobile_events
    UNION ALL SELECT 'games.platform', platform FROM games
    UNION ALL SELECT 'games.user_score', user_score FROM games
    UNION ALL SELECT 'listings.locality_name', locality_name FROM listings
    UNION ALL SELECT 'listings.rooms', rooms::VARCHAR FROM listings)
SELECT field,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value NULLS LAST)::INT
           AS frequency_rank,
       value, count(*) AS row_count
FROM cells GROUP BY field, value
