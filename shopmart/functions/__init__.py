"""Column expressions for money, time and strict parsing."""
