"""Jobs that build the protocols for all accepted requests in a single pass over the tables."""
