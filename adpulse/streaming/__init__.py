"""Structured Streaming versions of the ingest, cleaning and KPI jobs."""
