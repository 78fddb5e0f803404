"""Column expressions over raw fare text."""
