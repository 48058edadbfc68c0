"""Structured Streaming versions of the ingest, KPI and alert jobs."""
