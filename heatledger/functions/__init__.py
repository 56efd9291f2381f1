"""Column expressions for grading rules, labels, report text and parameter types."""
