"""Read-only entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
