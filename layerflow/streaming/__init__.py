"""Structured Streaming jobs over the layer tables and the landing area."""
