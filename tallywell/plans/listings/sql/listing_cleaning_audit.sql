-- Raw listings per cleaning outcome.
SELECT outcome, count(j.outcome) AS listings,
       100 * count(j.outcome) / nullif(sum(count(j.outcome)) OVER (), 0) AS listings_pct,
       count(j.outcome) FILTER (ceiling_height IS NULL) AS imputed_heights,
       count(*) FILTER (ceiling_height <> height) AS repaired_heights
FROM (VALUES ('no_floors_total'), ('no_locality'), ('ceiling_height'), ('last_price'), ('rooms'),
             ('total_area'), ('kept')) t(outcome)
LEFT JOIN $screened_listings j USING (outcome) GROUP BY 1
