-- The stream ends up with the batch KPIs of every day.
SELECT * FROM $daily_kpis
