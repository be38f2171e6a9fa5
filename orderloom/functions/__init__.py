"""Column expressions: text, conversions, sales measures and times."""
