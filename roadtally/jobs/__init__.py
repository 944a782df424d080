"""Idempotent batch steps that take DataFrames and read from or write to a ``Lake``."""
