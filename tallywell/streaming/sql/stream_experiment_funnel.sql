-- The stream ends up with the batch funnel.
SELECT exp_id, step, event_name, devices FROM $experiment_funnel
