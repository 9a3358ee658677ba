"""Jobs that compute exact or approximate profiles of data with no declared constraints."""
