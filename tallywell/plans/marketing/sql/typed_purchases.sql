-- All purchases; a time that doesn't read back as it was written is null.
SELECT user_id,
       CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = event_dt THEN parsed END AS event_dt,
       if(isnan(revenue), NULL, revenue) AS revenue
FROM (SELECT *, try_strptime(event_dt, '%Y-%m-%d %H:%M:%S') AS parsed FROM purchases)
