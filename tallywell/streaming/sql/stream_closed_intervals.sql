-- The intervals that the three-day watermarks of both logs have passed.
SELECT * EXCLUDE (slot) FROM $interval_metrics
WHERE interval_start + INTERVAL 15 MINUTE + INTERVAL 3 DAY
      <= least((SELECT max(time) FROM feed_actions), (SELECT max(time) FROM message_actions))
