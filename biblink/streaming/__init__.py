"""Structured Streaming jobs over the dump record feed."""
