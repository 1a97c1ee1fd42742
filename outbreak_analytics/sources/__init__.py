"""Readers: stored Parquet input tables, layout CSV folders, relational staging tables."""
