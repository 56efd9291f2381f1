"""Jobs that analyze how registered defects change over time."""
