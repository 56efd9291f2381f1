"""Batch jobs. Each takes a SparkSession and the directory of the inspection tables and returns a DataFrame."""
