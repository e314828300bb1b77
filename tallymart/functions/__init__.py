"""Column expressions for money, dates and labels, using only Spark built-in functions."""
