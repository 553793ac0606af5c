"""Readers of the saved API data and of the stored tables, and table sinks."""
