-- Complete rows of the three groups.
SELECT * FROM experiment_events WHERE COLUMNS(*) IS NOT NULL AND exp_id IN (246, 247, 248)
