-- Devices and payers seen by the end of each day.
WITH log AS (
    SELECT DISTINCT device_id_hash AS device, exp_id = 248 AS treated,
           event_name = 'payment_done' AS paid, event_timestamp::DATE AS seen
    FROM $clean_experiment_events),
totals AS (
    SELECT day,
           count(DISTINCT device) FILTER (NOT treated) AS control_devices,
           count(DISTINCT device) FILTER (NOT treated AND paid) AS control_payers,
           count(DISTINCT device) FILTER (treated) AS treatment_devices,
           count(DISTINCT device) FILTER (treated AND paid) AS treatment_payers,
           count(DISTINCT device) FILTER (paid) / count(DISTINCT device) AS p
    FROM (SELECT DISTINCT seen AS day FROM log) JOIN log ON seen <= day GROUP BY 1)
SELECT * EXCLUDE (p),
       (control_payers / nullif(control_devices, 0)
           - treatment_payers / nullif(treatment_devices, 0))
           / nullif(sqrt(p * (1 - p) * (1 / control_devices + 1 / treatment_devices)), 0) AS z
FROM totals
