"""Jobs that detect violations of a model's constraints."""
