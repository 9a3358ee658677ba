"""SQL queries and views on the order database."""
