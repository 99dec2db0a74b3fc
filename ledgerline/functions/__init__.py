"""Column expressions and small plan helpers reused by the operators."""
