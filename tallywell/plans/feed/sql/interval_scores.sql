-- Every metric value beside its baseline: the same time on the 13 days before.
WITH metrics AS (
    SELECT interval_start, unnest(['users', 'likes', 'views', 'ctr', 'messages']) AS metric,
           unnest([users, likes, views, ctr, messages])::DOUBLE AS value
    FROM $interval_metrics),
wanted AS (SELECT *, interval_start - to_days(unnest(range(1, 14))) AS earlier FROM metrics),
scores AS (
    SELECT a.interval_start, a.metric, a.value, count(b.value) AS baseline_points,
           avg(b.value) AS baseline_mean, avg(b.value) - 3 * stddev_samp(b.value) AS lower_bound
    FROM wanted a LEFT JOIN metrics b ON a.metric = b.metric AND a.earlier = b.interval_start
    GROUP BY 1, 2, 3)
SELECT *,
       CASE WHEN lower_bound - value > 1e-9 THEN 100 * (value - baseline_mean) / baseline_mean
       END AS deviation_pct,
       coalesce(lower_bound - value > 1e-9, false) AS is_alert
FROM scores
