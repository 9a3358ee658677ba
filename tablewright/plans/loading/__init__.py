"""Jobs that ingest raw exports and feeds into a database."""
