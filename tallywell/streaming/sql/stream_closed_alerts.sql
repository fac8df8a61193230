-- The alerts on intervals that have closed.
SELECT * FROM $alert_backtest
WHERE interval_start IN (SELECT interval_start FROM $stream_closed_intervals)
