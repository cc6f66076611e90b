"""Sinks that write CSV, JSON, text and Parquet output to any file system Spark supports."""
