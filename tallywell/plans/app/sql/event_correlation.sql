-- Correlation of the intensities of every two actions.
WITH grid AS (SELECT * FROM $user_action_grid)
SELECT x.event_name AS event_x, y.event_name AS event_y,
       if(isnan(corr(x.intensity, y.intensity)), NULL, corr(x.intensity, y.intensity)) AS r
FROM grid x JOIN grid y USING (user_id) GROUP BY 1, 2
