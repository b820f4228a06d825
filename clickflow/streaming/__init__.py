"""Structured Streaming jobs over the click log, landed lines and correction batches."""
