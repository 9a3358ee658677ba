"""Reports on the wholesale database."""
