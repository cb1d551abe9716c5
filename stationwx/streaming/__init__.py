"""Structured Streaming jobs over arriving readings and delivered files."""
