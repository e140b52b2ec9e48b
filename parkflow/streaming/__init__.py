"""Structured Streaming jobs over the parking feed."""
