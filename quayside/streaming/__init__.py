"""Structured Streaming versions of the loads and reports.

Sources must deliver rows in arrival order across micro-batches. Results are otherwise independent
of micro-batch boundaries. No watermark is set, because duplicates must be detected no matter how
late they arrive.
"""
