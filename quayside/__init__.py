"""Ingest, validate, warehouse and analyse online marketplace feeds with Spark."""
