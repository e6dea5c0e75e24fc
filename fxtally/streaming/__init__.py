"""Structured Streaming maintenance of the daily volume table."""
