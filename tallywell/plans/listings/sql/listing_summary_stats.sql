-- Summary statistics per measure.
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM $listing_measures GROUP BY 1
