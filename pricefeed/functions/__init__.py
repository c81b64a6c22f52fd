"""Column expressions for prices, timestamps, locations and names."""
