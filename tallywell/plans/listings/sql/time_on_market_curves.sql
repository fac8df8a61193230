-- Kaplan-Meier estimates, with each step's listings at risk counted anew.
WITH durations AS (
    SELECT rooms, days_exposition IS NOT NULL AS is_closed,
           coalesce(ceil(days_exposition)::BIGINT,
                    max(first_day_exposition::DATE) OVER () - first_day_exposition::DATE) AS days
    FROM $listings_clean WHERE first_day_exposition IS NOT NULL),
steps AS (
    SELECT rooms, days,
           (SELECT count(*) FROM durations b WHERE b.rooms = a.rooms AND b.days >= a.days)
               AS at_risk,
           count(*) AS closed
    FROM durations a WHERE is_closed AND days >= 0 GROUP BY rooms, days)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY rooms ORDER BY days) AS share_remaining
FROM steps
