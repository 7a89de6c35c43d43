"""Column expressions for timestamps, text and type conversion."""
