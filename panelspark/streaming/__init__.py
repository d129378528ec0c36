"""Structured Streaming jobs over panel deliveries and model scores."""
