"""Batch and streaming table I/O."""
