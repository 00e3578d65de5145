"""Structured Streaming jobs over deliveries as they arrive."""
