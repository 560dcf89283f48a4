"""Column expressions for cleaning and parsing strings."""
