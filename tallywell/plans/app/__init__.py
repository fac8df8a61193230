"""Classifieds app analytics: user behaviour leading up to viewing a seller's contacts."""
