-- Billed lines and acquired users, each marked with whether its day has the other.
WITH billed AS (SELECT * FROM $typed_costs WHERE dt IS NOT NULL AND channel IS NOT NULL),
won AS (SELECT * FROM $user_profiles WHERE channel IS NOT NULL),
entries AS (
    SELECT dt, channel, costs, 0 AS people,
           EXISTS (FROM won w WHERE w.dt = b.dt AND w.channel = b.channel) AS is_matched
    FROM billed b
    UNION ALL
    SELECT dt, channel, 0, 1, EXISTS (FROM billed b WHERE w.dt = b.dt AND w.channel = b.channel)
    FROM won w)
SELECT date_trunc('month', dt)::DATE AS month_start, channel, sum(costs) AS spend,
       sum(if(is_matched, costs, 0)) AS allocated_spend,
       sum(if(is_matched, 0, costs)) AS unallocated_spend,
       sum(people)::BIGINT AS users, sum(if(is_matched, 0, people))::BIGINT AS unbilled_users
FROM entries GROUP BY 1, 2
