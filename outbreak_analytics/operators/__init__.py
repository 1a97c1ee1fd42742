"""Reusable DataFrame operators: date snapshots, aggregates, rankings, daily series, set operations."""
