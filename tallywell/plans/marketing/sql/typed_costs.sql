-- All billed lines; a date that doesn't read back as it was written is null.
SELECT CASE WHEN strftime(parsed, '%Y-%m-%d') = dt THEN parsed::DATE END AS dt, channel,
       if(NOT isnan(costs), costs, 0) AS costs
FROM (SELECT *, try_strptime(dt, '%Y-%m-%d') AS parsed FROM ad_costs)
