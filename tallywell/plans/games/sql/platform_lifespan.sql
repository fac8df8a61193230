-- Years with a release per platform, and their distribution.
WITH clean AS (SELECT * FROM $games_clean)
SELECT platform, min(year_of_release) AS first_year, max(year_of_release) AS last_year,
       count(DISTINCT year_of_release) AS active_years, avg(active_years) OVER () AS mean_years,
       quantile_cont(active_years, 0.25) OVER () AS q1_years,
       median(active_years) OVER () AS median_years,
       quantile_cont(active_years, 0.75) OVER () AS q3_years,
       count(*) OVER () / (SELECT count(DISTINCT year_of_release) FROM clean) AS platforms_per_year
FROM clean WHERE platform IS NOT NULL GROUP BY 1
