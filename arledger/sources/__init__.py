"""Readers for landed lines and stored tables, and writers of typed tables."""
