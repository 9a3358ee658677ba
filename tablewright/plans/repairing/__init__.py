"""Jobs that clean and restructure data so that constraints can be enforced on it."""
