"""Column expressions for timestamps, field parsing and report formatting."""
