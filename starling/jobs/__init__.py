"""Runnable jobs: each takes a SparkSession and the folder holding the staged
tables (``<folder>/<table>.parquet``) and returns its result DataFrame."""
