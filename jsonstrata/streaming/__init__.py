"""Structured Streaming versions of the raw-history load and its monitors."""
