"""Structured Streaming jobs over arriving raw report files."""
