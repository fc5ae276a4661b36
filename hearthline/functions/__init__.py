"""Column expressions: they take and return ``Column`` objects and start no job."""
