-- Every user set beside the means of all their peers.
WITH earned AS (
    SELECT user_id, sum(revenue) AS revenue FROM $paid_cohort JOIN $typed_purchases USING (user_id)
    WHERE event_dt < first_ts + INTERVAL 14 DAY GROUP BY 1),
members AS (
    SELECT user_id, coalesce(revenue, 0) AS revenue, acquisition_cost AS cost,
           unnest(['device', 'region', 'channel']) AS dimension,
           unnest([device, region, channel]) AS dimension_value,
           unnest([region, channel, device]) AS second, unnest([channel, device, region]) AS third
    FROM $paid_cohort LEFT JOIN earned USING (user_id)),
matched AS (
    SELECT a.dimension, a.dimension_value, a.user_id, a.revenue, a.cost,
           avg(b.revenue) AS peer_revenue, avg(b.cost) AS peer_cost
    FROM members a LEFT JOIN members b
      ON a.dimension = b.dimension AND a.dimension_value <> b.dimension_value
     AND a.second IS NOT DISTINCT FROM b.second AND a.third IS NOT DISTINCT FROM b.third
    WHERE a.dimension_value IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT dimension, dimension_value, count(*) AS cohort_size, count(peer_cost) AS matched_users,
       sum(revenue) FILTER (peer_cost IS NOT NULL)
           / nullif(sum(cost) FILTER (peer_cost IS NOT NULL), 0) AS roi,
       sum(peer_revenue) / nullif(sum(peer_cost), 0) AS peer_roi
FROM matched GROUP BY 1, 2
