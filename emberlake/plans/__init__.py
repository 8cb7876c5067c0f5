"""The jobs. Each public job takes ``(spark, data_dir, **params)`` and returns a DataFrame."""
