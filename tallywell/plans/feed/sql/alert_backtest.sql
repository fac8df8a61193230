-- Every score that alerts.
SELECT * EXCLUDE (is_alert) FROM $interval_scores WHERE is_alert
