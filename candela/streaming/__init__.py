"""Continuous jobs over the trade feed with Structured Streaming."""
