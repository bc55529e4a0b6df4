"""Column expressions for text, numbers, periods and KPIs, using only Spark's built-in functions."""
