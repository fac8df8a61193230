-- The tests of each screen's reach up to their z statistic.
WITH log AS (SELECT * FROM $clean_experiment_events),
devices AS (
    SELECT exp_id, list(DISTINCT event_name) AS seen,
           unnest((SELECT list(DISTINCT event_name) FROM log)) AS event_name
    FROM log GROUP BY exp_id, device_id_hash),
sides AS (
    SELECT event_name, comparison, exp_id <> b AS in_a, event_name IN seen AS reached
    FROM (VALUES ('246-247', [246], 247), ('246-248', [246], 248), ('247-248', [247], 248),
                 ('controls-248', [246, 247], 248)) t(comparison, a, b)
    JOIN devices ON exp_id IN a OR exp_id = b)
SELECT event_name, comparison,
       count(*) FILTER (in_a) AS devices_a, count(*) FILTER (in_a AND reached) AS reached_a,
       count(*) FILTER (NOT in_a) AS devices_b, count(*) FILTER (NOT in_a AND reached) AS reached_b,
       (reached_a / nullif(devices_a, 0) - reached_b / nullif(devices_b, 0))
           / nullif(sqrt(var_pop(reached::INT) * (1 / devices_a + 1 / devices_b)), 0) AS z
FROM sides GROUP BY 1, 2
