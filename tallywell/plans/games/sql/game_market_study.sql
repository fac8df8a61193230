-- Each region's five leading platforms and genres, and all age ratings.
WITH cells AS (
    SELECT facet, category, unnest(['na', 'eu', 'jp']) AS region,
           unnest([na_sales, eu_sales, jp_sales]) AS x
    FROM $reviewed_games UNPIVOT (category FOR facet IN (platform, genre, rating))),
ranked AS (
    SELECT facet, category, region, if(facet = 'rating', coalesce(sum(x), 0), avg(x)) AS sales,
           row_number()
               OVER (PARTITION BY facet, region ORDER BY round(sales, 9) DESC, category)::INT
               AS place
    FROM cells GROUP BY 1, 2, 3 HAVING sales IS NOT NULL QUALIFY facet = 'rating' OR place <= 5)
SELECT facet, category,
       max(sales) FILTER (region = 'na') AS na_sales, max(place) FILTER (region = 'na') AS na_rank,
       max(sales) FILTER (region = 'eu') AS eu_sales, max(place) FILTER (region = 'eu') AS eu_rank,
       max(sales) FILTER (region = 'jp') AS jp_sales, max(place) FILTER (region = 'jp') AS jp_rank
FROM ranked GROUP BY 1, 2
