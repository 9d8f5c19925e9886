"""Column expressions: relative dates, time arithmetic, names, file paths, source types and XML."""
