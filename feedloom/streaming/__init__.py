"""Structured Streaming jobs over the trade and phrase feeds."""
