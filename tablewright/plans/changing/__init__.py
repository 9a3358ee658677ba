"""Jobs that update, delete and archive rows."""
