"""Structured Streaming jobs: landing, validation, loads and monitors over arriving files."""
