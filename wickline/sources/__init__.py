"""Readers and writers for input datasets, JSON responses, CSV files and published tables."""
