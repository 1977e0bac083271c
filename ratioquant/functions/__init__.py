"""Column expressions for arithmetic, CSV parsing and probability distributions."""
