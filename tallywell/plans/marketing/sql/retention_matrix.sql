-- Retention of all users per acquisition date and payer flag, one column per lifetime day.
WITH users AS (
    SELECT user_id, dt, payer, list(floor(epoch(session_start - first_ts) / 86400)::INT) AS days
    FROM $user_profiles JOIN $typed_visits USING (user_id)
    WHERE session_start IS NOT NULL GROUP BY 1, 2, 3)
SELECT dt, payer, count(*) AS cohort_size,
       avg((0 IN days)::INT) AS day_0, avg((1 IN days)::INT) AS day_1,
       avg((2 IN days)::INT) AS day_2, avg((3 IN days)::INT) AS day_3,
       avg((4 IN days)::INT) AS day_4, avg((5 IN days)::INT) AS day_5,
       avg((6 IN days)::INT) AS day_6, avg((7 IN days)::INT) AS day_7,
       avg((8 IN days)::INT) AS day_8, avg((9 IN days)::INT) AS day_9,
       avg((10 IN days)::INT) AS day_10, avg((11 IN days)::INT) AS day_11,
       avg((12 IN days)::INT) AS day_12, avg((13 IN days)::INT) AS day_13
FROM users GROUP BY 1, 2
