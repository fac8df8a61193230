-- Detectable differences at 5% significance and 80% power, whose normal quantiles sum to 2.80.
SELECT event_name, reached_a / nullif(devices_a, 0) AS control_reach,
       devices_a AS control_devices, devices_b AS treatment_devices,
       2.801585218113 * sqrt(control_reach * (1 - control_reach)
           * (1 / control_devices + 1 / nullif(treatment_devices, 0))) AS detectable_difference
FROM $reach_z_scores WHERE comparison = 'controls-248'
