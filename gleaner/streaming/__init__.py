"""Micro-batch labelling with Structured Streaming."""
