"""Spark jobs that grade thermal inspections of electrical equipment and generate inspection protocols."""

__version__ = "0.2.0"
