"""Column expressions for cell parsing, JSON values, UTC date arithmetic and basic statistics."""
