"""Column expressions for text, names, numbers and vendor formats."""
