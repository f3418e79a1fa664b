"""Column expressions: store time, range bounds and key checks."""
