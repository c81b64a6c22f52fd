"""Data quality checks for landed archives, flattened observations and the fact table."""
