-- Users whose first times of a funnel's events rise strictly, step by step.
WITH RECURSIVE firsts AS (
    SELECT user_id, event_name, min(event_time) AS moment FROM $app_events_prepared GROUP BY 1, 2),
steps AS (
    SELECT funnel, generate_subscripts(split(funnel, '>'), 1)::INT AS step,
           unnest(split(funnel, '>')) AS event_name
    FROM (VALUES ('map>tips_show>contacts_show'), ('tips_show>contacts_show'),
                 ('photos_show>contacts_show'), ('advert_open>tips_show>contacts_show'),
                 ('search>photos_show>contacts_show'), ('search>contacts_show')) t(funnel)),
reached AS (
    SELECT funnel, step, user_id, moment FROM steps JOIN firsts USING (event_name) WHERE step = 1
    UNION ALL
    SELECT s.funnel, s.step, f.user_id, f.moment
    FROM reached r JOIN steps s ON s.funnel = r.funnel AND s.step = r.step + 1
    JOIN firsts f ON f.user_id = r.user_id AND f.event_name = s.event_name AND f.moment > r.moment)
SELECT funnel, step, event_name, count(user_id) AS users,
       100 * users / nullif(first_value(users) OVER in_order, 0) AS pct_of_first,
       100 * users / nullif(lag(users) OVER in_order, 0) AS pct_of_previous
FROM steps LEFT JOIN reached USING (funnel, step) GROUP BY 1, 2, 3
WINDOW in_order AS (PARTITION BY funnel ORDER BY step)
