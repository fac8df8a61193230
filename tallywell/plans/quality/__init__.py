"""Data quality reports for the raw exports."""
