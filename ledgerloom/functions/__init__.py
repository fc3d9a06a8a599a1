"""Column expressions and small plan-building helpers shared by all operators."""
