"""Predefined queries: functions that take a SparkSession and a directory of input tables and return a DataFrame.

Queries that write output also take ``out_dir``, the root of a ``Lake``. It defaults to a new directory under
``spark.checkpoint.dir``.
"""
