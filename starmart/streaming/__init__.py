"""Structured Streaming versions of the import and its monitors."""
