"""Column-level functions: lenient parsing, clause extraction, rating lookup, formatting."""
