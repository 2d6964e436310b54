"""End-to-end jobs. Each job takes ``(spark, root)`` and returns a DataFrame."""
