"""Column expressions for timestamps, place names, labels, numbers and coordinates."""
