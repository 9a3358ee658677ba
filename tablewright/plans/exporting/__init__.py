"""Jobs that export the database to downstream systems."""
