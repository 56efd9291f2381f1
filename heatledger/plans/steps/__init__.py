"""Grades, labels, galleries and printed text for all steps, independent of any report."""
