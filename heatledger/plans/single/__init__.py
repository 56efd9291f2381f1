"""Jobs that build the protocol for a single plant and period."""
