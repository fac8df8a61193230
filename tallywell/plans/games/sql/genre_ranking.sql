-- Genres ranked by total, median and mean sales.
SELECT genre, count(*) AS games, sum(total_sales) AS sum_sales,
       median(total_sales) AS median_sales, avg(total_sales) AS mean_sales,
       row_number() OVER (ORDER BY round(sum_sales, 9) DESC, genre)::INT AS sum_rank,
       row_number() OVER (ORDER BY round(median_sales, 9) DESC, genre)::INT AS median_rank,
       row_number() OVER (ORDER BY round(mean_sales, 9) DESC, genre)::INT AS mean_rank
FROM $reviewed_games GROUP BY 1
