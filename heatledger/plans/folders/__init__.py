"""Jobs that validate and run report folders, the format sites use to define custom reports."""
