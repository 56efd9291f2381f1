"""Jobs that write protocols and their records to persistent storage."""
