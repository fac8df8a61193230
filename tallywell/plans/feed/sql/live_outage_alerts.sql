-- The scores of five runs, each of which posts one message if any metric alerts.
SELECT *, max(is_alert::BIGINT) OVER (PARTITION BY interval_start) AS messages_posted
FROM $gapless_scores
WHERE interval_start IN ('2025-04-05 20:00:00', '2025-04-08 20:00:00', '2025-04-15 20:00:00',
                         '2025-04-16 21:00:00', '2025-04-16 21:15:00')
