"""Structured Streaming jobs over scan files that arrive complete."""
