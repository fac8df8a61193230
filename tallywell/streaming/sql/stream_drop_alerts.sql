-- The stream ends up with the alerts of the backtest.
SELECT * FROM $alert_backtest
