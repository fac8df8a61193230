-- Runs of quarter hours in which a service logged nothing.
WITH logged AS (
    SELECT 'feed' AS service, time_bucket(INTERVAL 15 MINUTE, time) AS bucket FROM feed_actions
    UNION ALL SELECT 'messenger', time_bucket(INTERVAL 15 MINUTE, time) FROM message_actions),
grid AS (
    SELECT unnest(['feed', 'messenger']) AS service, bucket
    FROM (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 15 MINUTE)) AS bucket
          FROM logged)),
silent AS (
    SELECT *, epoch(bucket) / 900 - row_number() OVER (PARTITION BY service ORDER BY bucket) AS run
    FROM grid ANTI JOIN logged USING (service, bucket))
SELECT service, min(bucket) AS silent_from, max(bucket) + INTERVAL 15 MINUTE AS silent_until,
       count(*) AS buckets, coalesce(sum(n), 0)::BIGINT AS other_rows
FROM silent LEFT JOIN (SELECT bucket, count(*) AS n FROM logged GROUP BY 1) USING (bucket)
GROUP BY service, run
