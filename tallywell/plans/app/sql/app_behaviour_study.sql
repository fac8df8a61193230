-- Each action's reach and its relation to viewing contacts.
SELECT event_name, sum(n)::BIGINT AS events, count(*) FILTER (n > 0) AS users,
       round_even(1000 * users / count(*), 0) / 10 AS users_pct,
       count(*) FILTER (n > 0 AND is_converter) AS converters,
       CASE WHEN event_name NOT IN ('contacts_show', 'tips_show')
            THEN sum(if(is_converter, n, 0))::BIGINT END AS converter_events,
       CASE WHEN event_name <> 'tips_show'
            THEN round_even(1000 * converters / users, 0) / 10 END AS conversion_pct,
       CASE WHEN count(DISTINCT intensity) > 1 AND count(DISTINCT is_converter) > 1
            THEN corr(intensity, is_converter::INT) END AS target_r
FROM $user_action_grid GROUP BY 1
