-- Transitions between nodes that were made more than ten times.
WITH nodes AS (SELECT * FROM $flow_nodes)
SELECT p.step, source_event, target_event, a.node_id AS source_id, b.node_id AS target_id,
       count(*) AS transitions,
       round_even(1000 * transitions / sum(transitions) OVER (PARTITION BY a.node_id), 0) / 10
           AS outflow_pct
FROM $path_steps p
JOIN nodes a ON a.step = p.step AND a.event_name = source_event
JOIN nodes b ON b.step = p.step + 1 AND b.event_name = target_event
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 10
