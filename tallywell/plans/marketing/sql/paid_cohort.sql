-- Non-organic users who have been observed for 14 days.
SELECT * FROM $user_profiles
QUALIFY channel IS DISTINCT FROM 'organic' AND dt <= max(dt) OVER () - 13
