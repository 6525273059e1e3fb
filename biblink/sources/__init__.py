"""Readers: stored tables, raw dump records and plain text files."""
