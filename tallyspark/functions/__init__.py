"""Column expressions: money arithmetic, text rules and type coercion."""
