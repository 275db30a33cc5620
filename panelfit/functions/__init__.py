"""Column expressions and small executor-side array helpers."""
