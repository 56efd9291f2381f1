"""Models trained on the inspection history."""
