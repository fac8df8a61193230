-- Payer percent per region, device and channel.
SELECT dimension, dimension_value, count(*) AS users, count(*) FILTER (payer) AS payers,
       100 * payers / users AS payer_pct,
       row_number() OVER (PARTITION BY dimension ORDER BY payer_pct DESC, dimension_value)::INT
           AS share_rank
FROM $user_profiles UNPIVOT (dimension_value FOR dimension IN (region, device, channel))
GROUP BY 1, 2
