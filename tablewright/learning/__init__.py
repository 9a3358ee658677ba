"""Machine learning models for data repairs that exact constraints cannot resolve."""
