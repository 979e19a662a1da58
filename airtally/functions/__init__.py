"""Column expressions for amounts, times and ratios."""
