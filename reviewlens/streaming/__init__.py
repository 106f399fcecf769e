"""Structured Streaming jobs over the landed review log."""
