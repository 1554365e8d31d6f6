"""Batch jobs that load and maintain tables.

Each job takes a ``Database`` and DataFrames and is safe to rerun. Each also has a
``(spark, data_dir)`` entry point that runs it on ``Database.default`` and returns the stored data.
"""
