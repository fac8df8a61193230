-- The score tests up to their t statistic.
WITH sides AS (
    SELECT facet, category, count(*) AS n, avg(user_score) AS mean,
           n * var_pop(user_score) AS squares
    FROM $reviewed_games UNPIVOT (category FOR facet IN (platform, genre))
    WHERE user_score IS NOT NULL GROUP BY 1, 2)
SELECT c.*, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, a.mean AS mean_a, b.mean AS mean_b,
       (a.mean - b.mean)
           / sqrt(nullif(a.squares + b.squares, 0) / (a.n + b.n - 2) * (1 / a.n + 1 / b.n)) AS t
FROM (VALUES ('platform', 'XOne', 'PC'), ('genre', 'Action', 'Sports')) c(facet, group_a, group_b)
LEFT JOIN sides a ON a.facet = c.facet AND a.category = group_a
LEFT JOIN sides b ON b.facet = c.facet AND b.category = group_b
