"""Column expressions for name normalization, numeric parsing, labels and date arithmetic."""
