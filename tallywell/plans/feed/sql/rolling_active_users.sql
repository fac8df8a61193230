-- The exact counts that the rolling estimates approximate.
WITH labelled AS (
    SELECT 'all' AS segment, time::DATE AS day, user_id FROM feed_actions
    UNION ALL
    SELECT source, time::DATE, user_id FROM feed_actions WHERE source IN ('organic', 'ads')),
days AS (SELECT segment, day, count(*) AS actions FROM labelled GROUP BY 1, 2)
SELECT d.segment, d.day, d.actions,
       count(DISTINCT user_id) FILTER (u.day = d.day) AS dau,
       count(DISTINCT user_id) FILTER (u.day > d.day - 7) AS wau, count(DISTINCT user_id) AS mau
FROM days d JOIN (SELECT DISTINCT * FROM labelled) u
  ON u.segment = d.segment AND u.day BETWEEN d.day - 29 AND d.day
GROUP BY 1, 2, 3
