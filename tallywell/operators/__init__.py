"""Reusable, dataset-agnostic ``DataFrame -> DataFrame`` transformations.

Each is designed for skewed inputs, where a single key may account for a third of all rows.
"""
