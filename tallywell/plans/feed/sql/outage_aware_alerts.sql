-- Three-sigma drops over a gapless grid of quarter hours.
SELECT * EXCLUDE (is_alert) FROM $gapless_scores WHERE is_alert
