"""Structured Streaming forms of the period metrics."""
