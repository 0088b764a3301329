"""Structured Streaming jobs over arriving exports and archived pages."""
