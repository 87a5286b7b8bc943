"""Spark SQL expressions for exact arithmetic, dates and times, weather labels, strict JSON parsing and geometry."""
