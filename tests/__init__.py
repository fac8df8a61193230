"""Test suite for tallywell."""
