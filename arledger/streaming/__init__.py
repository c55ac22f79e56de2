"""Structured Streaming jobs over landed lines and appended payment rows."""
