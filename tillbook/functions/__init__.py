"""Column expressions for text, measures, dates and JSON, using only built-in Spark functions."""
