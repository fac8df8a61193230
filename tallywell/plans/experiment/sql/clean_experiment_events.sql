-- Valid rows of devices that were seen in one group only.
SELECT * FROM $valid_experiment_events
QUALIFY count(DISTINCT exp_id) OVER (PARTITION BY device_id_hash) = 1
