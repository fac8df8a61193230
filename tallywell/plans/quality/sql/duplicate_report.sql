-- Identical rows per raw table.
WITH copies(table_name, n) AS (
    SELECT 'feed_actions', count(*) FROM feed_actions t GROUP BY t
    UNION ALL SELECT 'message_actions', count(*) FROM message_actions t GROUP BY t
    UNION ALL SELECT 'visits', count(*) FROM visits t GROUP BY t
    UNION ALL SELECT 'purchases', count(*) FROM purchases t GROUP BY t
    UNION ALL SELECT 'ad_costs', count(*) FROM ad_costs t GROUP BY t
    UNION ALL SELECT 'mobile_events', count(*) FROM mobile_events t GROUP BY t
    UNION ALL SELECT 'mobile_sources', count(*) FROM mobile_sources t GROUP BY t
    UNION ALL SELECT 'experiment_events', count(*) FROM experiment_events t GROUP BY t
    UNION ALL SELECT 'games', count(*) FROM games t GROUP BY t
    UNION ALL SELECT 'listings', count(*) FROM listings t GROUP BY t)
SELECT table_name, sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows,
       total_rows - distinct_rows AS surplus_rows, max(n) AS max_copies,
       round_even(10000 * surplus_rows / total_rows, 0) / 100 AS loss_pct
FROM copies GROUP BY 1
