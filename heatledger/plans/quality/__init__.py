"""Profiling and data quality jobs for the inspection tables."""
