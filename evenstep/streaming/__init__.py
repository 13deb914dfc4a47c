"""Structured Streaming operators and helpers for starting queries."""
