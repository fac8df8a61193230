-- The latest quarter hour's scores, from the closed intervals of the 14 days before the clock.
WITH feed_actions AS (
    FROM main.feed_actions WHERE time >= '2025-04-02 20:15:30' AND time < '2025-04-16 20:15:00'),
message_actions AS (
    FROM main.message_actions WHERE time >= '2025-04-02 20:15:30')
SELECT * FROM $interval_scores QUALIFY interval_start = max(interval_start) OVER ()
