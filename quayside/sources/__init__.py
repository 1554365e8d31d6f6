"""Readers for feeds, CSV files and API pages; writers for tables, JSON and databases."""
