-- Valid events with their install sources: rounded, deduplicated, then with names merged.
WITH parsed AS (
    SELECT user_id, source, event_name, epoch_us(TRY_CAST(event_time AS TIMESTAMP)) AS us
    FROM mobile_events JOIN mobile_sources USING (user_id)
    WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')),
rounded AS (
    SELECT DISTINCT user_id, source, event_name,
           make_timestamp((us + 499999 + us // 1000000 % 2) // 1000000 * 1000000) AS event_time
    FROM parsed WHERE us IS NOT NULL AND event_name IS NOT NULL)
SELECT user_id, source, event_time,
       CASE WHEN event_name = 'show_contacts' THEN 'contacts_show'
            WHEN event_name LIKE '%search%' THEN 'search' ELSE event_name END AS event_name,
       event_time::DATE AS event_date, strftime(event_time, '%H:%M:%S') AS time_of_day
FROM rounded
