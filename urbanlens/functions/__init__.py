"""Column expressions for parsing collected text."""
