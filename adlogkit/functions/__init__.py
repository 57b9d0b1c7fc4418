"""Column expressions and user-function helpers."""
