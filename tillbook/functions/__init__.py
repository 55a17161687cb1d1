"""Column expressions for validation, CSV parsing, type conversion, labels and statistics."""
