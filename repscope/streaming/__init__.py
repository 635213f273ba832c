"""Structured Streaming jobs over the comment log and the scored store."""
