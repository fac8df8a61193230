-- Daily volume of the log.
SELECT event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (event_date = first_date) AS new_users,
       count(DISTINCT user_id) FILTER (event_name = 'contacts_show') AS contact_users
FROM (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first_date FROM $app_events_prepared)
GROUP BY 1
