"""Record extraction from a crawler's stored pages. This package does not fetch pages."""
