"""Game catalogue analytics: platforms, genres, scores, regional preferences and sales forecasts."""
