"""Column expressions and window frames shared by the whole library."""
