-- Mean acquisition cost of non-organic users.
WITH paid AS (SELECT * FROM $user_profiles WHERE channel IS DISTINCT FROM 'organic')
SELECT 'channel' AS scope, channel, count(*) AS users, avg(acquisition_cost) AS cac
FROM paid WHERE channel IS NOT NULL GROUP BY 2
UNION ALL SELECT 'all', 'All users', count(*), avg(acquisition_cost) FROM paid
