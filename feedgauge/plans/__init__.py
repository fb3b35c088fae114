"""Runnable jobs: each takes ``(spark, data_dir, ...)``, applies operators to sources and returns the result.

Each ``*_sql`` module holds independent DuckDB reference queries used to test the corresponding job module.
"""
