"""Statistics over all measurements, used to evaluate the grading method and its limits."""
