"""Structured Streaming jobs over the intake log."""
