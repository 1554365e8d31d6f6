"""Business reports.

Each report is a function that takes DataFrames with one row per key, such as warehouse dimensions.
A companion ``(spark, data_dir)`` function runs it directly against the feeds.
"""
