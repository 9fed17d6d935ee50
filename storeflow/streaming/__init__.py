"""Structured Streaming jobs over arriving order documents."""
