-- Every purchase paired with all earlier touches of its buyer.
WITH touches AS (
    SELECT DISTINCT user_id, session_start, channel FROM $typed_visits WHERE channel IS NOT NULL),
bought AS (
    SELECT row_number() OVER () AS id, user_id, event_dt, coalesce(revenue, 0) AS revenue
    FROM $typed_purchases WHERE user_id IS NOT NULL AND event_dt IS NOT NULL),
paired AS (
    SELECT coalesce(channel, '(none)') AS channel, revenue,
           row_number() OVER (PARTITION BY id ORDER BY session_start, t.channel) = 1 AS is_first,
           row_number() OVER (PARTITION BY id ORDER BY session_start DESC, t.channel) = 1
               AS is_last,
           1 / count(*) OVER (PARTITION BY id) AS part
    FROM bought b LEFT JOIN touches t ON b.user_id = t.user_id AND session_start <= event_dt),
credited AS (
    SELECT unnest(['first_touch', 'last_touch', 'linear']) AS model, channel,
           unnest([is_first::DOUBLE, is_last::DOUBLE, part]) AS credit, revenue
    FROM paired),
entries AS (
    SELECT model, channel, credit, credit * revenue AS earned, 0 AS costs
    FROM credited WHERE credit > 0
    UNION ALL
    SELECT unnest(['first_touch', 'last_touch', 'linear']), channel, 0, 0, costs
    FROM $typed_costs WHERE dt IS NOT NULL AND channel IS NOT NULL)
SELECT model, channel, sum(credit) AS purchases, sum(earned) AS revenue, sum(costs) AS spend,
       sum(earned) / nullif(sum(costs), 0) AS roi
FROM entries GROUP BY 1, 2
