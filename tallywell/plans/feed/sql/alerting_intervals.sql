-- The figures of each alert digest, without its wording.
SELECT interval_start, count(*) AS alerts,
       string_agg(metric, ','
           ORDER BY list_position(['users', 'likes', 'views', 'ctr', 'messages'], metric))
               AS metrics,
       min(deviation_pct) AS worst_deviation_pct
FROM $alert_backtest GROUP BY 1
