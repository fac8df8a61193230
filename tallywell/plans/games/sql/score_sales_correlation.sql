-- Correlation of each score with sales per current platform.
SELECT platform, score, count(x) AS pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT total_sales) FILTER (x IS NOT NULL) > 1
            THEN corr(x, total_sales) END AS r
FROM $reviewed_games UNPIVOT INCLUDE NULLS (x FOR score IN (critic_score, user_score))
WHERE platform IS NOT NULL GROUP BY 1, 2
