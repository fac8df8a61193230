-- The stream ends up with the batch history.
SELECT * EXCLUDE (slot, message_users) FROM $interval_metrics
