"""Structured Streaming versions of the store merge and the duplicate match."""
