-- The mart's rows for the day before the run date.
SELECT * FROM $activity_mart_backfill WHERE event_date = '2025-04-15'
