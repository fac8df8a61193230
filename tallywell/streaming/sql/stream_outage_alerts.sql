-- The stream ends with the alerts of the backtest up to the same clock time.
SELECT * FROM $outage_aware_alerts
