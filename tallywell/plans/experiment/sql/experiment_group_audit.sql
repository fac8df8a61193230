-- Overlap and balance of every two groups.
WITH devices AS (
    SELECT list(DISTINCT exp_id) AS seen_in, unnest([246, 246, 247]) AS group_a,
           unnest([247, 248, 248]) AS group_b
    FROM $valid_experiment_events GROUP BY device_id_hash)
SELECT group_a, group_b,
       count(*) FILTER (group_a IN seen_in) AS devices_a,
       count(*) FILTER (group_b IN seen_in) AS devices_b,
       count(*) FILTER (group_a IN seen_in AND group_b IN seen_in) AS shared_devices,
       count(*) FILTER (seen_in = [group_a]) AS sole_a,
       count(*) FILTER (seen_in = [group_b]) AS sole_b,
       (sole_a - sole_b) / nullif(sqrt(sole_a + sole_b), 0) AS balance_z
FROM devices GROUP BY 1, 2
