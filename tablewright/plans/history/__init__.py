"""Jobs that process change logs."""
