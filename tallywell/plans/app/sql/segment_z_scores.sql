-- The conversion tests up to their z statistic.
WITH users AS (
    SELECT list(DISTINCT event_name) AS done, bool_or(event_name = 'contacts_show') AS converted
    FROM $app_events_prepared GROUP BY user_id),
members AS (
    SELECT *, extra_event IN done AS in_a
    FROM (VALUES ('tips_show', 'tips_click'), ('search', 'photos_show')) t(base_event, extra_event)
    JOIN users ON base_event IN done)
SELECT base_event, extra_event,
       count(*) FILTER (in_a) AS users_a, count(*) FILTER (in_a AND converted) AS converters_a,
       converters_a / nullif(users_a, 0) AS rate_a,
       count(*) FILTER (NOT in_a) AS users_b,
       count(*) FILTER (NOT in_a AND converted) AS converters_b,
       converters_b / nullif(users_b, 0) AS rate_b,
       (rate_a - rate_b) / nullif(sqrt(var_pop(converted::INT) * (1 / users_a + 1 / users_b)), 0)
           AS z
FROM members GROUP BY 1, 2
