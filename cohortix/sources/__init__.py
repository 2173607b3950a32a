"""Readers for the input tables, ingestion and table profiling."""
