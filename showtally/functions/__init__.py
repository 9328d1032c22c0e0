"""Column expressions for dates, text and JSON."""
