"""Jobs that audit the requested protocols against the inspection data and against each other."""
