"""Reusable DataFrame transformations.

All of them handle data skew, where a single key accounts for a large share of the rows.
"""
