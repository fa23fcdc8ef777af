"""Structured Streaming jobs over arriving landing-feed files."""
