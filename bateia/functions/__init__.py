"""Column expressions for cleaning, type conversion and KPIs, using only built-in Spark functions."""
